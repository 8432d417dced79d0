-- Pass and fail counts of the six trip rules, every row counted.
WITH s AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE trip_distance > 0 AND trip_distance < 400) AS p_trip_distance_validity,
         count(*) FILTER (WHERE fare_amount > 3 AND fare_amount < 1500) AS p_fare_amount_validity,
         count(*) FILTER (WHERE fare_amount = round(fare_amount, 2)) AS p_fare_amount_precision,
         count(*) FILTER (WHERE pickup_zip >= 10000 AND pickup_zip < 100000) AS p_pickup_zip_validity,
         count(*) FILTER (WHERE tpep_dropoff_datetime > tpep_pickup_datetime) AS p_pickup_dropoff_compliance,
         count(*) FILTER (WHERE driver IS NOT NULL) AS p_driver_completeness
  FROM taxi_trips
)
SELECT 'terrible_trips_dq' AS dataset, 'trip_distance_validity' AS expectation, p_trip_distance_validity::BIGINT AS passing_records, (n - p_trip_distance_validity)::BIGINT AS failing_records FROM s
UNION ALL
SELECT 'terrible_trips_dq' AS dataset, 'fare_amount_validity' AS expectation, p_fare_amount_validity::BIGINT AS passing_records, (n - p_fare_amount_validity)::BIGINT AS failing_records FROM s
UNION ALL
SELECT 'terrible_trips_dq' AS dataset, 'fare_amount_precision' AS expectation, p_fare_amount_precision::BIGINT AS passing_records, (n - p_fare_amount_precision)::BIGINT AS failing_records FROM s
UNION ALL
SELECT 'terrible_trips_dq' AS dataset, 'pickup_zip_validity' AS expectation, p_pickup_zip_validity::BIGINT AS passing_records, (n - p_pickup_zip_validity)::BIGINT AS failing_records FROM s
UNION ALL
SELECT 'terrible_trips_dq' AS dataset, 'pickup_dropoff_compliance' AS expectation, p_pickup_dropoff_compliance::BIGINT AS passing_records, (n - p_pickup_dropoff_compliance)::BIGINT AS failing_records FROM s
UNION ALL
SELECT 'terrible_trips_dq' AS dataset, 'driver_completeness' AS expectation, p_driver_completeness::BIGINT AS passing_records, (n - p_driver_completeness)::BIGINT AS failing_records FROM s
