WITH marked AS (
    SELECT *, (lag(dest) OVER rotation = origin AND lag(arrdelay) OVER rotation >= 15
        AND depdelay >= 15) IS TRUE AS linked
    FROM (${aircraft_legs}) WINDOW rotation AS (PARTITION BY tailnum, date ORDER BY leg_no)
), chained AS (
    SELECT *,
        count(*) FILTER (NOT linked) OVER (PARTITION BY tailnum, date ORDER BY leg_no) AS chain
    FROM marked
)
SELECT tailnum, date, min(crsdeptime) AS first_crsdeptime, arg_min(origin, leg_no) AS first_origin,
    arg_min(arrdelay, leg_no) AS first_delay, arg_max(dest, leg_no) AS last_dest, count(*) AS legs,
    sum(arrdelay) FILTER (linked) AS later_delay
FROM chained GROUP BY tailnum, date, chain HAVING count(*) >= 2
