WITH declared AS (
    SELECT list({'name': column_name, 'type': column_type}) AS columns FROM (DESCRIBE flights)
), lines AS (${flight_fields}), cells AS (
    SELECT line_id, len(fields) > len(names) AS surplus, place, c.name, c.type,
        fields[list_position(names, c.name)] AS field,
        if(list_contains(${null_tokens}, field), NULL, field) AS value
    FROM (SELECT *, unnest((FROM declared)) AS c, unnest(range(29)) AS place FROM lines)
), judged AS (
    SELECT line_id, surplus, map(list(name), list(value)) AS all_values,
        arg_min(name, place) FILTER (NOT surplus AND value IS NOT NULL AND CASE type
            WHEN 'DOUBLE' THEN NOT regexp_full_match(value, ' *[+-]?\d+(\.\d+)? *')
            WHEN 'BIGINT'
                THEN TRY_CAST(regexp_extract(value, '^ *([+-]?\d+)(\.0+)? *$', 1) AS BIGINT) IS NULL
        END) AS bad_column
    FROM cells GROUP BY line_id, surplus
), verdicts AS (
    SELECT line_id, bad_column,
        CASE WHEN surplus THEN 'surplus_fields' WHEN bad_column IS NOT NULL THEN 'bad_number' END
            AS reject_reason,
        if(reject_reason IS NULL, all_values, NULL) AS v
    FROM judged
)
SELECT line_id, file_id, reject_reason, bad_column,
    v['year']::DECIMAL(38, 0)::BIGINT AS year,
    v['month']::DECIMAL(38, 0)::BIGINT AS month,
    v['dayofmonth']::DECIMAL(38, 0)::BIGINT AS dayofmonth,
    v['dayofweek']::DECIMAL(38, 0)::BIGINT AS dayofweek,
    v['deptime']::DOUBLE AS deptime,
    v['crsdeptime']::DECIMAL(38, 0)::BIGINT AS crsdeptime,
    v['arrtime']::DOUBLE AS arrtime,
    v['crsarrtime']::DECIMAL(38, 0)::BIGINT AS crsarrtime,
    v['uniquecarrier'] AS uniquecarrier,
    v['flightnum']::DECIMAL(38, 0)::BIGINT AS flightnum,
    v['tailnum'] AS tailnum,
    v['actualelapsedtime']::DOUBLE AS actualelapsedtime,
    v['crselapsedtime']::DOUBLE AS crselapsedtime,
    v['airtime']::DOUBLE AS airtime,
    v['arrdelay']::DOUBLE AS arrdelay,
    v['depdelay']::DOUBLE AS depdelay,
    v['origin'] AS origin,
    v['dest'] AS dest,
    v['distance']::DECIMAL(38, 0)::BIGINT AS distance,
    v['taxiin']::DOUBLE AS taxiin,
    v['taxiout']::DOUBLE AS taxiout,
    v['cancelled']::DECIMAL(38, 0)::BIGINT AS cancelled,
    v['cancellationcode'] AS cancellationcode,
    v['diverted']::DECIMAL(38, 0)::BIGINT AS diverted,
    v['carrierdelay']::DOUBLE AS carrierdelay,
    v['weatherdelay']::DOUBLE AS weatherdelay,
    v['nasdelay']::DOUBLE AS nasdelay,
    v['securitydelay']::DOUBLE AS securitydelay,
    v['lateaircraftdelay']::DOUBLE AS lateaircraftdelay
FROM verdicts JOIN flight_lines USING (line_id)
