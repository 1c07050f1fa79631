SELECT *, row_number() OVER (PARTITION BY tailnum, date ORDER BY crsdeptime) AS leg_no
FROM (
    SELECT tailnum, date, crsdeptime, origin, dest, crsarrtime, depdelay, arrdelay,
        [greatest(cause, 0) FOR cause IN
            [carrierdelay, weatherdelay, nasdelay, securitydelay, lateaircraftdelay]] AS causes
    FROM (${dated_flights})
    WHERE arrived AND COLUMNS(['origin', 'dest', 'depdelay']) IS NOT NULL AND tailnum <> 'UNKNOWN'
        AND crsdeptime BETWEEN 0 AND 2400 AND crsdeptime % 100 < 60
        AND crsarrtime BETWEEN 0 AND 2400 AND crsarrtime % 100 < 60
    QUALIFY row_number() OVER (
        PARTITION BY tailnum, date, crsdeptime
        ORDER BY origin, dest, crsarrtime, depdelay, arrdelay, causes
    ) = 1
)
