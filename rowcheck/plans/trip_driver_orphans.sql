-- Trip drivers with no roster row, with their trip counts.
SELECT driver, count(*)::BIGINT AS trip_rows FROM taxi_trips
WHERE driver IS NOT NULL AND driver NOT IN (SELECT driver FROM taxi_drivers WHERE driver IS NOT NULL)
GROUP BY driver
