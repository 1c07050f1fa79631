SELECT month_start,
    row_number() OVER (PARTITION BY month_start ORDER BY late_rate DESC, departures DESC, origin)
        AS origin_rank,
    * EXCLUDE (month_start)
FROM (
    SELECT month_start, origin, count(*) AS departures,
        count(*) FILTER (depdelay >= 15) AS late_departures,
        late_departures / departures AS late_rate
    FROM (${dated_flights}) WHERE cancelled = 0 AND origin IS NOT NULL AND depdelay IS NOT NULL
    GROUP BY month_start, origin HAVING count(*) >= 10
)
QUALIFY origin_rank <= 5
