SELECT year, month, dayofmonth, uniquecarrier, flightnum, origin, concat_ws(',',
    CASE WHEN date IS NULL THEN 'date' END,
    CASE WHEN dayofweek <> isodow(date) THEN 'weekday' END,
    CASE WHEN len([
        c FOR c IN [deptime, crsdeptime, arrtime, crsarrtime]
        IF c < 0 OR c > 2400 OR c <> floor(c) OR c % 100 >= 60
    ]) > 0 THEN 'clock' END,
    CASE WHEN 'Unknown' IN (cancellation_status, diversion_status) THEN 'flag' END,
    CASE WHEN cancellationcode IS NOT NULL
        AND (cancellationcode NOT IN ('A', 'B', 'C', 'D') OR cancelled = 0) THEN 'code' END,
    CASE WHEN actualelapsedtime <= 0 OR crselapsedtime <= 0 OR airtime <= 0 THEN 'duration' END,
    CASE WHEN actualelapsedtime <> taxiout + airtime + taxiin THEN 'elapsed' END,
    CASE WHEN arrdelay >= 15
        AND arrdelay <> carrierdelay + weatherdelay + nasdelay + securitydelay + lateaircraftdelay
        THEN 'causes' END
) AS broken_rules
FROM (${stage_flights}) WHERE broken_rules <> ''
