-- Counts of the trip rule pickup_dropoff_compliance.
WITH s AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE tpep_dropoff_datetime > tpep_pickup_datetime) AS p_pickup_dropoff_compliance
  FROM taxi_trips
)
SELECT 'terrible_trips_dq' AS dataset, 'pickup_dropoff_compliance' AS expectation, p_pickup_dropoff_compliance::BIGINT AS passing_records, (n - p_pickup_dropoff_compliance)::BIGINT AS failing_records FROM s
