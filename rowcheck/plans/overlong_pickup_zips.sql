-- Trips whose pickup zip prints longer than five characters.
SELECT * FROM taxi_trips WHERE length(CAST(pickup_zip AS VARCHAR)) > 5
