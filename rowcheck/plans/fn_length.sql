-- Characters of each pickup zip as decimal text.
SELECT trip_id, pickup_zip, length(CAST(pickup_zip AS VARCHAR))::INTEGER AS zip_length FROM taxi_trips
