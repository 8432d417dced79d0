-- Roster rows with age at most zero.
SELECT * FROM taxi_drivers WHERE age <= 0
