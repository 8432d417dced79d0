-- Valid trips and fares per pickup day: from the rows that had arrived a day after it ended, and from all rows.
WITH days AS (SELECT DISTINCT tpep_pickup_datetime::DATE AS day FROM taxi_trips WHERE tpep_pickup_datetime IS NOT NULL),
known AS (
  SELECT d.day, t.* FROM days d JOIN taxi_trips t ON t.ingested_at < d.day + INTERVAL 2 DAY
  QUALIFY row_number() OVER (PARTITION BY d.day, trip_id ORDER BY ingested_at DESC, tpep_pickup_datetime DESC NULLS LAST, tpep_dropoff_datetime DESC NULLS LAST, trip_distance DESC NULLS LAST, fare_amount DESC NULLS LAST, pickup_zip DESC NULLS LAST, dropoff_zip DESC NULLS LAST, driver DESC NULLS LAST) = 1
),
latest AS (SELECT * FROM taxi_trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY ingested_at DESC, tpep_pickup_datetime DESC NULLS LAST, tpep_dropoff_datetime DESC NULLS LAST, trip_distance DESC NULLS LAST, fare_amount DESC NULLS LAST, pickup_zip DESC NULLS LAST, dropoff_zip DESC NULLS LAST, driver DESC NULLS LAST) = 1),
first AS (
  SELECT day, count(*) AS n, sum(fare_amount) AS fares FROM known WHERE tpep_pickup_datetime::DATE = day AND coalesce(trip_distance > 0 AND trip_distance < 400, false) AND coalesce(fare_amount > 3 AND fare_amount < 1500, false)
         AND coalesce(fare_amount = round(fare_amount, 2), false) AND coalesce(pickup_zip >= 10000 AND pickup_zip < 100000, false)
         AND coalesce(tpep_dropoff_datetime > tpep_pickup_datetime, false) AND driver IS NOT NULL GROUP BY day
),
current AS (
  SELECT tpep_pickup_datetime::DATE AS day, count(*) AS n, sum(fare_amount) AS fares FROM latest WHERE coalesce(trip_distance > 0 AND trip_distance < 400, false) AND coalesce(fare_amount > 3 AND fare_amount < 1500, false)
         AND coalesce(fare_amount = round(fare_amount, 2), false) AND coalesce(pickup_zip >= 10000 AND pickup_zip < 100000, false)
         AND coalesce(tpep_dropoff_datetime > tpep_pickup_datetime, false) AND driver IS NOT NULL GROUP BY ALL
)
SELECT coalesce(f.day, c.day) AS pickup_date, coalesce(f.n, 0)::BIGINT AS first_trips, coalesce(f.fares, 0) AS first_fares,
       coalesce(c.n, 0)::BIGINT AS current_trips, coalesce(c.fares, 0) AS current_fares
FROM first f FULL JOIN current c ON f.day = c.day
