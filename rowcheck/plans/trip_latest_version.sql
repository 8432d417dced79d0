-- One row per trip id: the latest arrival, ties by the remaining columns.
SELECT trip_id, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, fare_amount, pickup_zip, dropoff_zip, driver, ingested_at FROM taxi_trips
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY ingested_at DESC NULLS LAST, tpep_pickup_datetime DESC NULLS LAST, tpep_dropoff_datetime DESC NULLS LAST, trip_distance DESC NULLS LAST, fare_amount DESC NULLS LAST, pickup_zip DESC NULLS LAST, dropoff_zip DESC NULLS LAST, driver DESC NULLS LAST) = 1
