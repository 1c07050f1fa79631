SELECT * REPLACE (TRY_CAST(lat AS DOUBLE) AS lat, TRY_CAST(long AS DOUBLE) AS long)
FROM (
    SELECT fields[list_position(names, 'iata')] AS iata,
        fields[list_position(names, 'airport')] AS airport,
        fields[list_position(names, 'city')] AS city,
        fields[list_position(names, 'country')] AS country,
        fields[list_position(names, 'lat')] AS lat,
        fields[list_position(names, 'long')] AS long
    FROM (${dimension_records}) WHERE label = 'airports.csv'
)
WHERE regexp_full_match(ifnull(COLUMNS(['lat', 'long']), '0'), ' *[+-]?\d+(\.\d+)? *')
