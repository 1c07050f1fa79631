SELECT fields[list_position(names, 'code')] AS code,
    fields[list_position(names, 'description')] AS description
FROM (${dimension_records}) WHERE label = 'carriers.csv'
