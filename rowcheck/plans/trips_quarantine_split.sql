-- Every trip flagged when any rule fails or is NULL.
SELECT trip_id, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, fare_amount, pickup_zip, dropoff_zip, driver, ingested_at, NOT (coalesce(trip_distance > 0 AND trip_distance < 400, false) AND coalesce(fare_amount > 3 AND fare_amount < 1500, false) AND coalesce(fare_amount = round(fare_amount, 2), false) AND coalesce(pickup_zip >= 10000 AND pickup_zip < 100000, false) AND coalesce(tpep_dropoff_datetime > tpep_pickup_datetime, false) AND coalesce(driver IS NOT NULL, false)) AS is_quarantined
FROM taxi_trips
