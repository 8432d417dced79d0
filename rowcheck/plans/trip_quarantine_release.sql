-- Trips that ever failed a rule: first failing version, release by the first version after the last failing one, reasons.
WITH versions AS (
  SELECT trip_id, ingested_at, list_filter([
    CASE WHEN NOT coalesce(driver IS NOT NULL, false) THEN 'driver_completeness' END,
    CASE WHEN NOT coalesce(fare_amount = round(fare_amount, 2), false) THEN 'fare_amount_precision' END,
    CASE WHEN NOT coalesce(fare_amount > 3 AND fare_amount < 1500, false) THEN 'fare_amount_validity' END,
    CASE WHEN NOT coalesce(tpep_dropoff_datetime > tpep_pickup_datetime, false) THEN 'pickup_dropoff_compliance' END,
    CASE WHEN NOT coalesce(pickup_zip >= 10000 AND pickup_zip < 100000, false) THEN 'pickup_zip_validity' END,
    CASE WHEN NOT coalesce(trip_distance > 0 AND trip_distance < 400, false) THEN 'trip_distance_validity' END], lambda x: x IS NOT NULL) AS failed
  FROM taxi_trips
  QUALIFY row_number() OVER (PARTITION BY trip_id, ingested_at ORDER BY tpep_pickup_datetime DESC NULLS LAST, tpep_dropoff_datetime DESC NULLS LAST, trip_distance DESC NULLS LAST, fare_amount DESC NULLS LAST, pickup_zip DESC NULLS LAST, dropoff_zip DESC NULLS LAST, driver DESC NULLS LAST) = 1
),
failing AS (
  SELECT trip_id, min(ingested_at) AS quarantined_at, max(ingested_at) AS last_at, arg_max(failed, ingested_at) AS failed_rules
  FROM versions WHERE len(failed) > 0 GROUP BY trip_id
)
SELECT f.trip_id, f.quarantined_at,
       (SELECT min(v.ingested_at) FROM versions v WHERE v.trip_id = f.trip_id AND v.ingested_at > f.last_at) AS released_at,
       f.failed_rules
FROM failing f
