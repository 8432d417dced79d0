-- Groups of identical trip rows with at least two copies.
SELECT trip_id, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, fare_amount, pickup_zip, dropoff_zip, driver, ingested_at, count(*)::BIGINT AS copies FROM taxi_trips GROUP BY ALL HAVING count(*) >= 2
