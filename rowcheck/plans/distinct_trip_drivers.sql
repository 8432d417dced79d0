-- Distinct driver values of trips, NULL included.
SELECT DISTINCT driver FROM taxi_trips
