-- Expected and actual column types of the input tables, with an ok flag per column.
WITH expected(table_name, column_name, expected_type) AS (
  VALUES ('taxi_trips', 'tpep_pickup_datetime', 'timestamp'), ('taxi_trips', 'tpep_dropoff_datetime', 'timestamp'),
         ('taxi_trips', 'trip_distance', 'int'), ('taxi_trips', 'pickup_zip', 'int'), ('taxi_trips', 'dropoff_zip', 'int'),
         ('taxi_trips', 'fare_amount', 'double'), ('taxi_trips', 'driver', 'string'),
         ('taxi_drivers', 'driver', 'string'), ('taxi_drivers', 'state', 'string'), ('taxi_drivers', 'phone_number', 'string'),
         ('taxi_drivers', 'age', 'int'), ('taxi_drivers', 'years_driving', 'int'),
         ('state_codes', 'state', 'string'), ('state_codes', 'stateabv', 'string')
),
actual AS (
  SELECT table_name, lower(column_name) AS column_name,
         CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
                        WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(data_type) END AS actual_type
  FROM duckdb_columns() WHERE table_name IN ('taxi_trips', 'taxi_drivers', 'state_codes')
)
SELECT coalesce(e.table_name, a.table_name) AS table_name, coalesce(e.column_name, a.column_name) AS column_name,
       e.expected_type, a.actual_type,
       coalesce(e.expected_type IS NULL OR a.actual_type = e.expected_type
                OR (e.expected_type = 'timestamp' AND a.actual_type = 'timestamp_ntz'), false) AS ok
FROM expected e FULL OUTER JOIN actual a ON e.table_name = a.table_name AND e.column_name = a.column_name
