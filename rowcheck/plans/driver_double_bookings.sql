-- Trips that overlap another trip of the same driver in time, and how many.
WITH spans AS (
  SELECT trip_id, driver, least(tpep_pickup_datetime, tpep_dropoff_datetime) AS trip_start, greatest(tpep_pickup_datetime, tpep_dropoff_datetime) AS trip_end
  FROM (SELECT * FROM taxi_trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY ingested_at DESC, tpep_pickup_datetime DESC NULLS LAST, tpep_dropoff_datetime DESC NULLS LAST, trip_distance DESC NULLS LAST, fare_amount DESC NULLS LAST, pickup_zip DESC NULLS LAST, dropoff_zip DESC NULLS LAST, driver DESC NULLS LAST) = 1)
  WHERE driver IS NOT NULL AND tpep_pickup_datetime <> tpep_dropoff_datetime
)
SELECT a.trip_id, a.driver, a.trip_start, a.trip_end, count(*)::BIGINT AS clashing_trips
FROM spans a JOIN spans b ON a.driver = b.driver AND a.trip_id <> b.trip_id AND a.trip_start < b.trip_end AND b.trip_start < a.trip_end
GROUP BY ALL
