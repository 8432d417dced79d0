-- Counts of the one SQL-declared constraint, trip distance above zero.
WITH s AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE trip_distance > 0) AS p_distance_example
  FROM taxi_trips
)
SELECT 'terrible_trips_dq_sql' AS dataset, 'distance_example' AS expectation, p_distance_example::BIGINT AS passing_records, (n - p_distance_example)::BIGINT AS failing_records FROM s
