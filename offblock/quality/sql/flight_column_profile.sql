SELECT year, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(DISTINCT if(number = 0, '0', value)) AS distinct_count,
    min(number) AS min_value, max(number) AS max_value
FROM (
    SELECT *, CASE
        WHEN column_name NOT IN ('uniquecarrier', 'tailnum', 'origin', 'dest', 'cancellationcode')
        THEN value::DOUBLE END AS number
    FROM (SELECT year, COLUMNS(* EXCLUDE (year))::VARCHAR FROM flights)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (year))))
)
GROUP BY year, column_name
