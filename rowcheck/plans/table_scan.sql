-- Every trip row.
SELECT * FROM taxi_trips
