WITH used AS (
    SELECT key_role, key_value, count(*) AS n FROM (
        SELECT unnest(['origin', 'dest', 'carrier', 'plane']) AS key_role,
            unnest([origin, dest, uniquecarrier, tailnum]) AS key_value
        FROM flights
    ) GROUP BY ALL
), listed AS (
    SELECT key_role, key_value, count(*) AS n FROM (
        SELECT unnest(['origin', 'dest']) AS key_role, iata AS key_value FROM airports
        UNION ALL SELECT 'carrier', code FROM carriers
        UNION ALL SELECT 'plane', tailnum FROM plane_data
    ) WHERE key_value IS NOT NULL GROUP BY ALL
), all_keys AS (
    SELECT key_role, key_value, ifnull(u.n, 0) AS flights, ifnull(l.n, 0) AS reference_rows,
        translate(trim(key_value, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            AS tidied
    FROM used u FULL JOIN listed l USING (key_role, key_value)
)
SELECT key_role, key_value,
    CASE WHEN key_value IS NULL THEN 'null_key' WHEN reference_rows = 0 THEN 'unmatched'
        ELSE 'repeated' END AS problem,
    flights, reference_rows,
    reference_rows = 0 AND EXISTS (
        FROM all_keys o
        WHERE o.key_role = k.key_role AND o.tidied = k.tidied AND o.reference_rows > 0
    ) AS near_match
FROM all_keys k WHERE reference_rows <> 1
