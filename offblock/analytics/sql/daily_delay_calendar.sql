WITH dated AS (${dated_flights}), calendar AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM dated
), days AS (
    SELECT date, count(year) AS flights, count(*) FILTER (cancelled = 1) AS cancelled_flights,
        count(*) FILTER (arrived) AS arrived_flights, count(*) FILTER (delayed) AS delayed_flights,
        median(arrdelay) FILTER (arrived) AS median_arr_delay
    FROM calendar LEFT JOIN dated USING (date) GROUP BY date
)
SELECT *, sum(delayed_flights) OVER recent / nullif(sum(arrived_flights) OVER recent, 0)
    AS delay_rate_7d
FROM days WINDOW recent AS (ORDER BY date ROWS 6 PRECEDING)
