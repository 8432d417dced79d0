-- Trips, late trips and the largest arrival delay per pickup date.
WITH t AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
         epoch_us(ingested_at) - epoch_us(CASE WHEN tpep_dropoff_datetime IS NULL THEN tpep_pickup_datetime
                                               WHEN tpep_pickup_datetime IS NULL THEN tpep_dropoff_datetime
                                               ELSE greatest(tpep_pickup_datetime, tpep_dropoff_datetime) END) AS delay
  FROM taxi_trips
)
SELECT pickup_date, count(*)::BIGINT AS trips,
       count(*) FILTER (WHERE delay > 86400000000::BIGINT)::BIGINT AS late_trips,
       max(floor(delay / 1000000))::BIGINT AS max_delay_seconds
FROM t GROUP BY pickup_date
