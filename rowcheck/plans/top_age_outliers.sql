-- The five oldest roster rows above age 100.
SELECT * FROM taxi_drivers WHERE age > 100
ORDER BY age DESC, driver ASC NULLS FIRST, years_driving ASC NULLS FIRST, state ASC NULLS FIRST, phone_number ASC NULLS FIRST LIMIT 5
