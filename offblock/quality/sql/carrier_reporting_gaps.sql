WITH reported AS (
    SELECT uniquecarrier, month_start, count(*) AS n
    FROM (${dated_flights}) WHERE uniquecarrier IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT uniquecarrier,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
            AS month_start
    FROM reported GROUP BY uniquecarrier
), months AS (
    SELECT uniquecarrier, month_start, ifnull(n, 0) AS flights
    FROM calendar LEFT JOIN reported USING (uniquecarrier, month_start)
)
SELECT m.uniquecarrier, m.month_start, m.flights, avg(other.flights) AS usual_flights
FROM months m JOIN months other ON other.uniquecarrier = m.uniquecarrier
    AND abs(date_diff('month', m.month_start, other.month_start)) BETWEEN 1 AND 3
GROUP BY ALL
HAVING 2 * m.flights < usual_flights
