-- The snapshot holds every trip row.
SELECT * FROM taxi_trips
