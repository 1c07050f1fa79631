WITH RECURSIVE legs AS (
    SELECT *, lag(list_sum(causes)) OVER rotation AS minutes_before,
        (lag(dest) OVER rotation = origin AND minutes_before > 0) IS TRUE AS linked
    FROM (${aircraft_legs}) WINDOW rotation AS (PARTITION BY tailnum, date ORDER BY leg_no)
), rooted AS (
    SELECT tailnum, date, leg_no, origin AS root_airport, false AS inherited,
        unnest(['carrier', 'weather', 'nas', 'security', 'untraced']) AS root_cause,
        unnest(causes[:4] || [if(linked, 0, causes[5])]) AS amount
    FROM legs
    UNION ALL
    SELECT l.tailnum, l.date, l.leg_no, root_airport, true, root_cause,
        l.causes[5] * amount / l.minutes_before
    FROM rooted r JOIN legs l
        ON l.tailnum = r.tailnum AND l.date = r.date AND l.leg_no = r.leg_no + 1
    WHERE l.linked AND amount > 0
)
SELECT year(date) AS year, root_airport, root_cause,
    sum(if(inherited, 0, amount)) AS direct_minutes,
    sum(if(inherited, amount, 0)) AS knock_on_minutes
FROM rooted WHERE amount > 0 GROUP BY ALL
