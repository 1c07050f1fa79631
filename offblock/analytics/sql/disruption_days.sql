WITH dated AS (${dated_flights}), days AS (
    SELECT date, count(*) AS flights, count(*) FILTER (cancelled = 1) AS cancelled_flights,
        count(*) FILTER (cancelled = 1 AND cancellationcode = 'B') AS weather_cancelled
    FROM dated GROUP BY date
), based AS (
    SELECT date, flights, cancelled_flights, (sum(flights) OVER base)::BIGINT AS base_flights,
        (sum(cancelled_flights) OVER base)::BIGINT AS base_cancelled, weather_cancelled
    FROM days
    WINDOW base AS (
        ORDER BY date RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
), worst AS (
    SELECT date, origin AS worst_origin FROM dated WHERE cancelled = 1 AND origin IS NOT NULL
    GROUP BY date, origin
    QUALIFY row_number() OVER (PARTITION BY date ORDER BY count(*) DESC, origin) = 1
)
SELECT * FROM based LEFT JOIN worst USING (date)
WHERE cancelled_flights >= 3 AND base_flights > 0
    AND cancelled_flights::HUGEINT * base_flights >= 3 * base_cancelled::HUGEINT * flights
