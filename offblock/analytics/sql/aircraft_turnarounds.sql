WITH legs AS (${aircraft_legs})
SELECT o.tailnum, o.date, o.crsdeptime, o.origin, o.depdelay, i.origin AS inbound_origin,
    i.arrdelay AS inbound_delay,
    (1440 + 60 * (o.crsdeptime // 100 - i.crsarrtime // 100) + o.crsdeptime % 100
        - i.crsarrtime % 100) % 1440 AS planned_ground,
    planned_ground + o.depdelay - i.arrdelay AS actual_ground
FROM legs o
JOIN legs i ON i.tailnum = o.tailnum AND i.date = o.date AND i.leg_no + 1 = o.leg_no
WHERE i.dest = o.origin
