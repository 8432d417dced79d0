-- Roster rows per exact driver value, NULL one group.
SELECT driver, count(*)::BIGINT AS num_driver_entries FROM taxi_drivers GROUP BY driver
