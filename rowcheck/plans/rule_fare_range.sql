-- Counts of the trip rule fare_amount_validity.
WITH s AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE fare_amount > 3 AND fare_amount < 1500) AS p_fare_amount_validity
  FROM taxi_trips
)
SELECT 'terrible_trips_dq' AS dataset, 'fare_amount_validity' AS expectation, p_fare_amount_validity::BIGINT AS passing_records, (n - p_fare_amount_validity)::BIGINT AS failing_records FROM s
