-- Per trip driver: trips, failing trips and the roster status of that name.
WITH checked AS (
  SELECT d.driver, d.age, d.years_driving, d.state, d.phone_number,
         n.valid_us_state, c.valid_us_state_abv, e.num_driver_entries
  FROM taxi_drivers d
  LEFT JOIN (SELECT DISTINCT state AS valid_us_state FROM state_codes WHERE state IS NOT NULL) n
         ON d.state = n.valid_us_state
  LEFT JOIN (SELECT DISTINCT stateabv AS valid_us_state_abv FROM state_codes WHERE stateabv IS NOT NULL) c
         ON d.state = c.valid_us_state_abv
  LEFT JOIN (SELECT driver AS k, count(*)::BIGINT AS num_driver_entries FROM taxi_drivers GROUP BY driver) e
         ON d.driver = e.k
),
roster AS (
  SELECT driver, bool_or(NOT (NOT (coalesce(driver IS NOT NULL, false) AND coalesce(num_driver_entries = 1, false) AND coalesce(age >= 19 AND age < 100, false) AND coalesce(phone_number IS NOT NULL, false) AND coalesce(regexp_full_match(phone_number, '[0-9]{10}|\([0-9]{3}\)[0-9]{3}-[0-9]{4}|\([0-9]{3}\) [0-9]{3} - [0-9]{4}|\([0-9]{3}\) [0-9]{3}-[0-9]{4}|[0-9]{3}\.[0-9]{3}\.[0-9]{4}'), false) AND coalesce(years_driving >= 0 AND years_driving < age, false) AND coalesce(state IS NOT NULL, false) AND coalesce(valid_us_state IS NOT NULL OR valid_us_state_abv IS NOT NULL, false)))) AS any_valid
  FROM checked WHERE driver IS NOT NULL GROUP BY driver
),
t AS (
  SELECT driver, count(*)::BIGINT AS trips, count(*) FILTER (WHERE NOT (coalesce(trip_distance > 0 AND trip_distance < 400, false) AND coalesce(fare_amount > 3 AND fare_amount < 1500, false) AND coalesce(fare_amount = round(fare_amount, 2), false) AND coalesce(pickup_zip >= 10000 AND pickup_zip < 100000, false) AND coalesce(tpep_dropoff_datetime > tpep_pickup_datetime, false) AND coalesce(driver IS NOT NULL, false)))::BIGINT AS failing_trips
  FROM taxi_trips GROUP BY driver
)
SELECT t.driver, t.trips, t.failing_trips,
       CASE WHEN r.driver IS NULL THEN 'unknown' WHEN r.any_valid THEN 'valid' ELSE 'quarantined' END AS roster_status
FROM t LEFT JOIN roster r ON t.driver = r.driver
