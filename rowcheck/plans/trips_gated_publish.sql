-- Trips and failing trips per arrival day; a day is published if at most half of its trips fail.
SELECT ingested_at::DATE AS arrival_date, count(*)::BIGINT AS trips,
       count(*) FILTER (NOT (coalesce(trip_distance > 0 AND trip_distance < 400, false)
         AND coalesce(fare_amount > 3 AND fare_amount < 1500, false)
         AND coalesce(fare_amount = round(fare_amount, 2), false)
         AND coalesce(pickup_zip >= 10000 AND pickup_zip < 100000, false)
         AND coalesce(tpep_dropoff_datetime > tpep_pickup_datetime, false)
         AND coalesce(driver IS NOT NULL, false)))::BIGINT AS failing_trips,
       failing_trips <= 0.5 * count(*) AS published
FROM taxi_trips GROUP BY ingested_at::DATE
