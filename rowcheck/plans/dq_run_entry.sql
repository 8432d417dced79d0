-- The run's report: trip rule counts and driver rule counts against the merged lookup.
WITH merged AS (
  SELECT state, stateabv FROM state_codes
  UNION ALL
  SELECT state, stateabv FROM state_updates u
  WHERE u.state IS NULL OR u.state NOT IN (SELECT state FROM state_codes WHERE state IS NOT NULL)
),
checked AS (
  SELECT d.driver, d.age, d.years_driving, d.state, d.phone_number,
         n.valid_us_state, c.valid_us_state_abv, e.num_driver_entries
  FROM taxi_drivers d
  LEFT JOIN (SELECT DISTINCT state AS valid_us_state FROM merged WHERE state IS NOT NULL) n
         ON d.state = n.valid_us_state
  LEFT JOIN (SELECT DISTINCT stateabv AS valid_us_state_abv FROM merged WHERE stateabv IS NOT NULL) c
         ON d.state = c.valid_us_state_abv
  LEFT JOIN (SELECT driver AS k, count(*)::BIGINT AS num_driver_entries FROM taxi_drivers GROUP BY driver) e
         ON d.driver = e.k
),
ds AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE driver IS NOT NULL) AS p_driver_completeness,
         count(*) FILTER (WHERE num_driver_entries = 1) AS p_driver_uniqueness,
         count(*) FILTER (WHERE age >= 19 AND age < 100) AS p_age_validity,
         count(*) FILTER (WHERE phone_number IS NOT NULL) AS p_phone_number_completeness,
         count(*) FILTER (WHERE regexp_full_match(phone_number, '[0-9]{10}|\([0-9]{3}\)[0-9]{3}-[0-9]{4}|\([0-9]{3}\) [0-9]{3} - [0-9]{4}|\([0-9]{3}\) [0-9]{3}-[0-9]{4}|[0-9]{3}\.[0-9]{3}\.[0-9]{4}')) AS p_phone_number_validity,
         count(*) FILTER (WHERE years_driving >= 0 AND years_driving < age) AS p_years_driving_validity,
         count(*) FILTER (WHERE state IS NOT NULL) AS p_state_completeness,
         count(*) FILTER (WHERE valid_us_state IS NOT NULL OR valid_us_state_abv IS NOT NULL) AS p_state_validity
  FROM checked
),
ts AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE trip_distance > 0 AND trip_distance < 400) AS p_trip_distance_validity,
         count(*) FILTER (WHERE fare_amount > 3 AND fare_amount < 1500) AS p_fare_amount_validity,
         count(*) FILTER (WHERE fare_amount = round(fare_amount, 2)) AS p_fare_amount_precision,
         count(*) FILTER (WHERE pickup_zip >= 10000 AND pickup_zip < 100000) AS p_pickup_zip_validity,
         count(*) FILTER (WHERE tpep_dropoff_datetime > tpep_pickup_datetime) AS p_pickup_dropoff_compliance,
         count(*) FILTER (WHERE driver IS NOT NULL) AS p_driver_completeness
  FROM taxi_trips
)
SELECT 'taxi_driver_dq' AS dataset, 'driver_completeness' AS expectation, p_driver_completeness::BIGINT AS passing_records, (n - p_driver_completeness)::BIGINT AS failing_records FROM ds
UNION ALL
SELECT 'taxi_driver_dq' AS dataset, 'driver_uniqueness' AS expectation, p_driver_uniqueness::BIGINT AS passing_records, (n - p_driver_uniqueness)::BIGINT AS failing_records FROM ds
UNION ALL
SELECT 'taxi_driver_dq' AS dataset, 'age_validity' AS expectation, p_age_validity::BIGINT AS passing_records, (n - p_age_validity)::BIGINT AS failing_records FROM ds
UNION ALL
SELECT 'taxi_driver_dq' AS dataset, 'phone_number_completeness' AS expectation, p_phone_number_completeness::BIGINT AS passing_records, (n - p_phone_number_completeness)::BIGINT AS failing_records FROM ds
UNION ALL
SELECT 'taxi_driver_dq' AS dataset, 'phone_number_validity' AS expectation, p_phone_number_validity::BIGINT AS passing_records, (n - p_phone_number_validity)::BIGINT AS failing_records FROM ds
UNION ALL
SELECT 'taxi_driver_dq' AS dataset, 'years_driving_validity' AS expectation, p_years_driving_validity::BIGINT AS passing_records, (n - p_years_driving_validity)::BIGINT AS failing_records FROM ds
UNION ALL
SELECT 'taxi_driver_dq' AS dataset, 'state_completeness' AS expectation, p_state_completeness::BIGINT AS passing_records, (n - p_state_completeness)::BIGINT AS failing_records FROM ds
UNION ALL
SELECT 'taxi_driver_dq' AS dataset, 'state_validity' AS expectation, p_state_validity::BIGINT AS passing_records, (n - p_state_validity)::BIGINT AS failing_records FROM ds
UNION ALL
SELECT 'terrible_trips_dq' AS dataset, 'trip_distance_validity' AS expectation, p_trip_distance_validity::BIGINT AS passing_records, (n - p_trip_distance_validity)::BIGINT AS failing_records FROM ts
UNION ALL
SELECT 'terrible_trips_dq' AS dataset, 'fare_amount_validity' AS expectation, p_fare_amount_validity::BIGINT AS passing_records, (n - p_fare_amount_validity)::BIGINT AS failing_records FROM ts
UNION ALL
SELECT 'terrible_trips_dq' AS dataset, 'fare_amount_precision' AS expectation, p_fare_amount_precision::BIGINT AS passing_records, (n - p_fare_amount_precision)::BIGINT AS failing_records FROM ts
UNION ALL
SELECT 'terrible_trips_dq' AS dataset, 'pickup_zip_validity' AS expectation, p_pickup_zip_validity::BIGINT AS passing_records, (n - p_pickup_zip_validity)::BIGINT AS failing_records FROM ts
UNION ALL
SELECT 'terrible_trips_dq' AS dataset, 'pickup_dropoff_compliance' AS expectation, p_pickup_dropoff_compliance::BIGINT AS passing_records, (n - p_pickup_dropoff_compliance)::BIGINT AS failing_records FROM ts
UNION ALL
SELECT 'terrible_trips_dq' AS dataset, 'driver_completeness' AS expectation, p_driver_completeness::BIGINT AS passing_records, (n - p_driver_completeness)::BIGINT AS failing_records FROM ts
