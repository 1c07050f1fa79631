SELECT 'airports' AS table_name, * FROM airports
UNION ALL BY NAME SELECT 'carriers' AS table_name, * FROM carriers
UNION ALL BY NAME SELECT 'plane_data' AS table_name, * FROM plane_data
