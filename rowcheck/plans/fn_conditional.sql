-- Roster rows with one never-NULL flag for a SQL-text predicate.
SELECT *, coalesce(age >= 19 AND age < 100 AND years_driving < age, false) AS adult_driver_passed_dq_check FROM taxi_drivers
