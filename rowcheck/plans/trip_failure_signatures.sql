-- Trips per exact sorted set of failing rules.
SELECT list_filter([CASE WHEN NOT coalesce(driver IS NOT NULL, false) THEN 'driver_completeness' END, CASE WHEN NOT coalesce(fare_amount = round(fare_amount, 2), false) THEN 'fare_amount_precision' END, CASE WHEN NOT coalesce(fare_amount > 3 AND fare_amount < 1500, false) THEN 'fare_amount_validity' END, CASE WHEN NOT coalesce(tpep_dropoff_datetime > tpep_pickup_datetime, false) THEN 'pickup_dropoff_compliance' END, CASE WHEN NOT coalesce(pickup_zip >= 10000 AND pickup_zip < 100000, false) THEN 'pickup_zip_validity' END, CASE WHEN NOT coalesce(trip_distance > 0 AND trip_distance < 400, false) THEN 'trip_distance_validity' END], lambda x: x IS NOT NULL) AS failed_rules, count(*)::BIGINT AS rows
FROM taxi_trips GROUP BY ALL
