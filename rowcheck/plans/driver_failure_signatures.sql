-- Checked roster rows per exact sorted set of failing rules.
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
)
SELECT list_filter([CASE WHEN NOT coalesce(age >= 19 AND age < 100, false) THEN 'age_validity' END, CASE WHEN NOT coalesce(driver IS NOT NULL, false) THEN 'driver_completeness' END, CASE WHEN NOT coalesce(num_driver_entries = 1, false) THEN 'driver_uniqueness' END, CASE WHEN NOT coalesce(phone_number IS NOT NULL, false) THEN 'phone_number_completeness' END, CASE WHEN NOT coalesce(regexp_full_match(phone_number, '[0-9]{10}|\([0-9]{3}\)[0-9]{3}-[0-9]{4}|\([0-9]{3}\) [0-9]{3} - [0-9]{4}|\([0-9]{3}\) [0-9]{3}-[0-9]{4}|[0-9]{3}\.[0-9]{3}\.[0-9]{4}'), false) THEN 'phone_number_validity' END, CASE WHEN NOT coalesce(state IS NOT NULL, false) THEN 'state_completeness' END, CASE WHEN NOT coalesce(valid_us_state IS NOT NULL OR valid_us_state_abv IS NOT NULL, false) THEN 'state_validity' END, CASE WHEN NOT coalesce(years_driving >= 0 AND years_driving < age, false) THEN 'years_driving_validity' END], lambda x: x IS NOT NULL) AS failed_rules, count(*)::BIGINT AS rows FROM checked GROUP BY ALL
