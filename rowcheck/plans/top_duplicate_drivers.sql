-- The five most frequent roster names.
SELECT driver, count(*)::BIGINT AS driver_count FROM taxi_drivers GROUP BY driver
ORDER BY driver_count DESC, driver ASC NULLS LAST LIMIT 5
