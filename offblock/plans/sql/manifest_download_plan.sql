WITH wanted AS (
    SELECT y || '.csv.bz2' AS label, 'flights_data/csv/flight_data_' || y || '.csv.bz2' AS raw_path,
        'flights_data/parquet/flight_data_' || y || '.parquet' AS parquet_path
    FROM range(1987, 2009) AS years(y)
    UNION ALL
    SELECT n || '.csv', format('supporting_data/{0}/csv/{0}.csv', n),
        format('supporting_data/{0}/parquet/{0}.parquet', n)
    FROM unnest(['airports', 'carriers', 'plane-data']) AS names(n)
), asked AS (
    SELECT manifest_id, unnest((SELECT list(wanted) FROM wanted), recursive := true) FROM manifests
)
SELECT manifest_id, label, ifnull(m.match_count, 0) AS match_count, persistent_id,
    'https://archive.example/api/access/datafile/:persistentId?persistentId=' || persistent_id
        AS download_url,
    CASE WHEN m.match_count IS NULL THEN 'missing' WHEN persistent_id IS NULL THEN 'no_id'
        ELSE 'ok' END AS status,
    raw_path, parquet_path
FROM asked LEFT JOIN (${manifest_labels}) m USING (manifest_id, label)
