SELECT fields[list_position(names, 'tailnum')] AS tailnum,
    fields[list_position(names, 'type')] AS type,
    fields[list_position(names, 'manufacturer')] AS manufacturer,
    fields[list_position(names, 'model')] AS model,
    fields[list_position(names, 'aircraft_type')] AS aircraft_type,
    fields[list_position(names, 'engine_type')] AS engine_type
FROM (${dimension_records}) WHERE label = 'plane-data.csv'
