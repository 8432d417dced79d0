-- Checked roster rows with one never-NULL flag per driver rule.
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
status AS (
  SELECT driver, age, years_driving, state, phone_number, valid_us_state, valid_us_state_abv, num_driver_entries,
       coalesce(age >= 19 AND age < 100, false) AS age_validity_passed_dq_check,
       coalesce(driver IS NOT NULL, false) AS driver_completeness_passed_dq_check,
       coalesce(num_driver_entries = 1, false) AS driver_uniqueness_passed_dq_check,
       coalesce(phone_number IS NOT NULL, false) AS phone_number_completeness_passed_dq_check,
       coalesce(regexp_full_match(phone_number, '[0-9]{10}|\([0-9]{3}\)[0-9]{3}-[0-9]{4}|\([0-9]{3}\) [0-9]{3} - [0-9]{4}|\([0-9]{3}\) [0-9]{3}-[0-9]{4}|[0-9]{3}\.[0-9]{3}\.[0-9]{4}'), false) AS phone_number_validity_passed_dq_check,
       coalesce(state IS NOT NULL, false) AS state_completeness_passed_dq_check,
       coalesce(valid_us_state IS NOT NULL OR valid_us_state_abv IS NOT NULL, false) AS state_validity_passed_dq_check,
       coalesce(years_driving >= 0 AND years_driving < age, false) AS years_driving_validity_passed_dq_check
  FROM checked
)
SELECT * FROM status
