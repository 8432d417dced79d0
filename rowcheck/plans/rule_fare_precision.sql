-- Counts of the trip rule fare_amount_precision.
WITH s AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE fare_amount = round(fare_amount, 2)) AS p_fare_amount_precision
  FROM taxi_trips
)
SELECT 'terrible_trips_dq' AS dataset, 'fare_amount_precision' AS expectation, p_fare_amount_precision::BIGINT AS passing_records, (n - p_fare_amount_precision)::BIGINT AS failing_records FROM s
