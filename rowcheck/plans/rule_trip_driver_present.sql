-- Counts of the trip rule driver_completeness.
WITH s AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE driver IS NOT NULL) AS p_driver_completeness
  FROM taxi_trips
)
SELECT 'terrible_trips_dq' AS dataset, 'driver_completeness' AS expectation, p_driver_completeness::BIGINT AS passing_records, (n - p_driver_completeness)::BIGINT AS failing_records FROM s
