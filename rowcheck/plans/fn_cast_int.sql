-- Fares truncated toward zero to int, NULL when out of range.
SELECT trip_id, fare_amount, TRY_CAST(trunc(fare_amount) AS INTEGER) AS fare_int FROM taxi_trips
