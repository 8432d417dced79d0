-- Roster rows with the number of rows sharing their name.
SELECT d.*, e.num_driver_entries FROM taxi_drivers d
LEFT JOIN (SELECT driver AS k, count(*)::BIGINT AS num_driver_entries FROM taxi_drivers GROUP BY driver) e ON d.driver = e.k
