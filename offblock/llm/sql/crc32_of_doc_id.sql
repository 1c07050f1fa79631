-- CRC-32 bit by bit, with the reflected polynomial 0xEDB88320.
xor(4294967295, list_reduce(
    [4294967295] || flatten([
        [(ascii(digit) >> place) & 1 FOR place IN range(8)]
        FOR digit IN string_split(doc_id::VARCHAR, '')
    ]),
    lambda crc, input: xor(crc >> 1, (xor(crc, input) & 1) * 3988292384)
))
