-- Counts of the trip rule trip_distance_validity.
WITH s AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE trip_distance > 0 AND trip_distance < 400) AS p_trip_distance_validity
  FROM taxi_trips
)
SELECT 'terrible_trips_dq' AS dataset, 'trip_distance_validity' AS expectation, p_trip_distance_validity::BIGINT AS passing_records, (n - p_trip_distance_validity)::BIGINT AS failing_records FROM s
