-- Every trip with one never-NULL pass flag per rule, in rule-name order.
SELECT trip_id, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, fare_amount, pickup_zip, dropoff_zip, driver, ingested_at,
       coalesce(driver IS NOT NULL, false) AS driver_completeness_passed_dq_check,
       coalesce(fare_amount = round(fare_amount, 2), false) AS fare_amount_precision_passed_dq_check,
       coalesce(fare_amount > 3 AND fare_amount < 1500, false) AS fare_amount_validity_passed_dq_check,
       coalesce(tpep_dropoff_datetime > tpep_pickup_datetime, false) AS pickup_dropoff_compliance_passed_dq_check,
       coalesce(pickup_zip >= 10000 AND pickup_zip < 100000, false) AS pickup_zip_validity_passed_dq_check,
       coalesce(trip_distance > 0 AND trip_distance < 400, false) AS trip_distance_validity_passed_dq_check
FROM taxi_trips
