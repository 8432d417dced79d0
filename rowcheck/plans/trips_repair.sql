-- Trips with swapped times, long fares and misspelt drivers repaired, what changed, and whether they still fail a rule.
WITH roster AS (SELECT DISTINCT driver FROM taxi_drivers WHERE driver IS NOT NULL),
single AS (SELECT lower(regexp_replace(regexp_replace(driver, '^[\t\n\x0B\f\r\p{Z}]+|[\t\n\x0B\f\r\p{Z}]+$', '', 'g'), '[\t\n\x0B\f\r\p{Z}]+', ' ', 'g')) AS name_key, min(driver) AS spelling FROM roster GROUP BY name_key HAVING count(*) = 1),
fixed AS (
  SELECT t.trip_id, t.tpep_pickup_datetime AS pickup, t.tpep_dropoff_datetime AS dropoff, t.fare_amount AS fare, t.driver AS name,
         CASE WHEN dropoff < pickup THEN dropoff ELSE pickup END AS tpep_pickup_datetime,
         CASE WHEN dropoff < pickup THEN pickup ELSE dropoff END AS tpep_dropoff_datetime,
         t.trip_distance,
         CASE WHEN isfinite(fare) THEN round(fare::VARCHAR::DECIMAL(38, 12), 2)::DOUBLE ELSE fare END AS fare_amount,
         t.pickup_zip, t.dropoff_zip,
         CASE WHEN t.driver IN (SELECT driver FROM roster) THEN t.driver ELSE coalesce(s.spelling, t.driver) END AS driver,
         t.ingested_at
  FROM taxi_trips t LEFT JOIN single s ON lower(regexp_replace(regexp_replace(t.driver, '^[\t\n\x0B\f\r\p{Z}]+|[\t\n\x0B\f\r\p{Z}]+$', '', 'g'), '[\t\n\x0B\f\r\p{Z}]+', ' ', 'g')) = s.name_key
)
SELECT trip_id, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, fare_amount, pickup_zip, dropoff_zip, driver, ingested_at,
       list_filter([CASE WHEN driver IS DISTINCT FROM name THEN 'driver' END,
                    CASE WHEN fare_amount IS DISTINCT FROM fare THEN 'fare_amount' END,
                    CASE WHEN tpep_dropoff_datetime IS DISTINCT FROM dropoff THEN 'tpep_dropoff_datetime' END,
                    CASE WHEN tpep_pickup_datetime IS DISTINCT FROM pickup THEN 'tpep_pickup_datetime' END], lambda x: x IS NOT NULL) AS changed_columns,
       NOT (coalesce(trip_distance > 0 AND trip_distance < 400, false)
         AND coalesce(fare_amount > 3 AND fare_amount < 1500, false)
         AND coalesce(fare_amount = round(fare_amount, 2), false)
         AND coalesce(pickup_zip >= 10000 AND pickup_zip < 100000, false)
         AND coalesce(tpep_dropoff_datetime > tpep_pickup_datetime, false)
         AND coalesce(driver IS NOT NULL, false)) AS is_quarantined
FROM fixed
