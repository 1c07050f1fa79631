-- No word is empty, so the empty token can stand for the end of a text.
WITH tokens AS (
    SELECT doc_id, ${crc32_of_doc_id} % 7 = 2 AS held_out,
        unnest(list_append(regexp_extract_all(
            translate(ifnull(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ), '')) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
    (SELECT ifnull(sum(c), 0) FROM counts)::BIGINT AS train_tokens,
    sum(log10((ifnull(c, 0) + 1) / (SELECT ifnull(sum(c + 1), 0) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
