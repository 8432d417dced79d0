-- Trips whose fare has more than two decimal places.
SELECT * FROM taxi_trips WHERE fare_amount != round(fare_amount, 2)
