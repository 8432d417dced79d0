-- Counts of the trip rule pickup_zip_validity.
WITH s AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE pickup_zip >= 10000 AND pickup_zip < 100000) AS p_pickup_zip_validity
  FROM taxi_trips
)
SELECT 'terrible_trips_dq' AS dataset, 'pickup_zip_validity' AS expectation, p_pickup_zip_validity::BIGINT AS passing_records, (n - p_pickup_zip_validity)::BIGINT AS failing_records FROM s
