-- Trips without a driver.
SELECT * FROM taxi_trips WHERE driver IS NULL
