-- Rows failing both rules, for every pair of driver rules.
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
SELECT 'age_validity' AS rule_a, 'driver_completeness' AS rule_b, count(*) FILTER (WHERE NOT coalesce(age >= 19 AND age < 100, false) AND NOT coalesce(driver IS NOT NULL, false))::BIGINT AS both_failing FROM checked
UNION ALL
SELECT 'age_validity' AS rule_a, 'driver_uniqueness' AS rule_b, count(*) FILTER (WHERE NOT coalesce(age >= 19 AND age < 100, false) AND NOT coalesce(num_driver_entries = 1, false))::BIGINT AS both_failing FROM checked
UNION ALL
SELECT 'age_validity' AS rule_a, 'phone_number_completeness' AS rule_b, count(*) FILTER (WHERE NOT coalesce(age >= 19 AND age < 100, false) AND NOT coalesce(phone_number IS NOT NULL, false))::BIGINT AS both_failing FROM checked
UNION ALL
SELECT 'age_validity' AS rule_a, 'phone_number_validity' AS rule_b, count(*) FILTER (WHERE NOT coalesce(age >= 19 AND age < 100, false) AND NOT coalesce(regexp_full_match(phone_number, '[0-9]{10}|\([0-9]{3}\)[0-9]{3}-[0-9]{4}|\([0-9]{3}\) [0-9]{3} - [0-9]{4}|\([0-9]{3}\) [0-9]{3}-[0-9]{4}|[0-9]{3}\.[0-9]{3}\.[0-9]{4}'), false))::BIGINT AS both_failing FROM checked
UNION ALL
SELECT 'age_validity' AS rule_a, 'state_completeness' AS rule_b, count(*) FILTER (WHERE NOT coalesce(age >= 19 AND age < 100, false) AND NOT coalesce(state IS NOT NULL, false))::BIGINT AS both_failing FROM checked
UNION ALL
SELECT 'age_validity' AS rule_a, 'state_validity' AS rule_b, count(*) FILTER (WHERE NOT coalesce(age >= 19 AND age < 100, false) AND NOT coalesce(valid_us_state IS NOT NULL OR valid_us_state_abv IS NOT NULL, false))::BIGINT AS both_failing FROM checked
UNION ALL
SELECT 'age_validity' AS rule_a, 'years_driving_validity' AS rule_b, count(*) FILTER (WHERE NOT coalesce(age >= 19 AND age < 100, false) AND NOT coalesce(years_driving >= 0 AND years_driving < age, false))::BIGINT AS both_failing FROM checked
UNION ALL
SELECT 'driver_completeness' AS rule_a, 'driver_uniqueness' AS rule_b, count(*) FILTER (WHERE NOT coalesce(driver IS NOT NULL, false) AND NOT coalesce(num_driver_entries = 1, false))::BIGINT AS both_failing FROM checked
UNION ALL
SELECT 'driver_completeness' AS rule_a, 'phone_number_completeness' AS rule_b, count(*) FILTER (WHERE NOT coalesce(driver IS NOT NULL, false) AND NOT coalesce(phone_number IS NOT NULL, false))::BIGINT AS both_failing FROM checked
UNION ALL
SELECT 'driver_completeness' AS rule_a, 'phone_number_validity' AS rule_b, count(*) FILTER (WHERE NOT coalesce(driver IS NOT NULL, false) AND NOT coalesce(regexp_full_match(phone_number, '[0-9]{10}|\([0-9]{3}\)[0-9]{3}-[0-9]{4}|\([0-9]{3}\) [0-9]{3} - [0-9]{4}|\([0-9]{3}\) [0-9]{3}-[0-9]{4}|[0-9]{3}\.[0-9]{3}\.[0-9]{4}'), false))::BIGINT AS both_failing FROM checked
UNION ALL
SELECT 'driver_completeness' AS rule_a, 'state_completeness' AS rule_b, count(*) FILTER (WHERE NOT coalesce(driver IS NOT NULL, false) AND NOT coalesce(state IS NOT NULL, false))::BIGINT AS both_failing FROM checked
UNION ALL
SELECT 'driver_completeness' AS rule_a, 'state_validity' AS rule_b, count(*) FILTER (WHERE NOT coalesce(driver IS NOT NULL, false) AND NOT coalesce(valid_us_state IS NOT NULL OR valid_us_state_abv IS NOT NULL, false))::BIGINT AS both_failing FROM checked
UNION ALL
SELECT 'driver_completeness' AS rule_a, 'years_driving_validity' AS rule_b, count(*) FILTER (WHERE NOT coalesce(driver IS NOT NULL, false) AND NOT coalesce(years_driving >= 0 AND years_driving < age, false))::BIGINT AS both_failing FROM checked
UNION ALL
SELECT 'driver_uniqueness' AS rule_a, 'phone_number_completeness' AS rule_b, count(*) FILTER (WHERE NOT coalesce(num_driver_entries = 1, false) AND NOT coalesce(phone_number IS NOT NULL, false))::BIGINT AS both_failing FROM checked
UNION ALL
SELECT 'driver_uniqueness' AS rule_a, 'phone_number_validity' AS rule_b, count(*) FILTER (WHERE NOT coalesce(num_driver_entries = 1, false) AND NOT coalesce(regexp_full_match(phone_number, '[0-9]{10}|\([0-9]{3}\)[0-9]{3}-[0-9]{4}|\([0-9]{3}\) [0-9]{3} - [0-9]{4}|\([0-9]{3}\) [0-9]{3}-[0-9]{4}|[0-9]{3}\.[0-9]{3}\.[0-9]{4}'), false))::BIGINT AS both_failing FROM checked
UNION ALL
SELECT 'driver_uniqueness' AS rule_a, 'state_completeness' AS rule_b, count(*) FILTER (WHERE NOT coalesce(num_driver_entries = 1, false) AND NOT coalesce(state IS NOT NULL, false))::BIGINT AS both_failing FROM checked
UNION ALL
SELECT 'driver_uniqueness' AS rule_a, 'state_validity' AS rule_b, count(*) FILTER (WHERE NOT coalesce(num_driver_entries = 1, false) AND NOT coalesce(valid_us_state IS NOT NULL OR valid_us_state_abv IS NOT NULL, false))::BIGINT AS both_failing FROM checked
UNION ALL
SELECT 'driver_uniqueness' AS rule_a, 'years_driving_validity' AS rule_b, count(*) FILTER (WHERE NOT coalesce(num_driver_entries = 1, false) AND NOT coalesce(years_driving >= 0 AND years_driving < age, false))::BIGINT AS both_failing FROM checked
UNION ALL
SELECT 'phone_number_completeness' AS rule_a, 'phone_number_validity' AS rule_b, count(*) FILTER (WHERE NOT coalesce(phone_number IS NOT NULL, false) AND NOT coalesce(regexp_full_match(phone_number, '[0-9]{10}|\([0-9]{3}\)[0-9]{3}-[0-9]{4}|\([0-9]{3}\) [0-9]{3} - [0-9]{4}|\([0-9]{3}\) [0-9]{3}-[0-9]{4}|[0-9]{3}\.[0-9]{3}\.[0-9]{4}'), false))::BIGINT AS both_failing FROM checked
UNION ALL
SELECT 'phone_number_completeness' AS rule_a, 'state_completeness' AS rule_b, count(*) FILTER (WHERE NOT coalesce(phone_number IS NOT NULL, false) AND NOT coalesce(state IS NOT NULL, false))::BIGINT AS both_failing FROM checked
UNION ALL
SELECT 'phone_number_completeness' AS rule_a, 'state_validity' AS rule_b, count(*) FILTER (WHERE NOT coalesce(phone_number IS NOT NULL, false) AND NOT coalesce(valid_us_state IS NOT NULL OR valid_us_state_abv IS NOT NULL, false))::BIGINT AS both_failing FROM checked
UNION ALL
SELECT 'phone_number_completeness' AS rule_a, 'years_driving_validity' AS rule_b, count(*) FILTER (WHERE NOT coalesce(phone_number IS NOT NULL, false) AND NOT coalesce(years_driving >= 0 AND years_driving < age, false))::BIGINT AS both_failing FROM checked
UNION ALL
SELECT 'phone_number_validity' AS rule_a, 'state_completeness' AS rule_b, count(*) FILTER (WHERE NOT coalesce(regexp_full_match(phone_number, '[0-9]{10}|\([0-9]{3}\)[0-9]{3}-[0-9]{4}|\([0-9]{3}\) [0-9]{3} - [0-9]{4}|\([0-9]{3}\) [0-9]{3}-[0-9]{4}|[0-9]{3}\.[0-9]{3}\.[0-9]{4}'), false) AND NOT coalesce(state IS NOT NULL, false))::BIGINT AS both_failing FROM checked
UNION ALL
SELECT 'phone_number_validity' AS rule_a, 'state_validity' AS rule_b, count(*) FILTER (WHERE NOT coalesce(regexp_full_match(phone_number, '[0-9]{10}|\([0-9]{3}\)[0-9]{3}-[0-9]{4}|\([0-9]{3}\) [0-9]{3} - [0-9]{4}|\([0-9]{3}\) [0-9]{3}-[0-9]{4}|[0-9]{3}\.[0-9]{3}\.[0-9]{4}'), false) AND NOT coalesce(valid_us_state IS NOT NULL OR valid_us_state_abv IS NOT NULL, false))::BIGINT AS both_failing FROM checked
UNION ALL
SELECT 'phone_number_validity' AS rule_a, 'years_driving_validity' AS rule_b, count(*) FILTER (WHERE NOT coalesce(regexp_full_match(phone_number, '[0-9]{10}|\([0-9]{3}\)[0-9]{3}-[0-9]{4}|\([0-9]{3}\) [0-9]{3} - [0-9]{4}|\([0-9]{3}\) [0-9]{3}-[0-9]{4}|[0-9]{3}\.[0-9]{3}\.[0-9]{4}'), false) AND NOT coalesce(years_driving >= 0 AND years_driving < age, false))::BIGINT AS both_failing FROM checked
UNION ALL
SELECT 'state_completeness' AS rule_a, 'state_validity' AS rule_b, count(*) FILTER (WHERE NOT coalesce(state IS NOT NULL, false) AND NOT coalesce(valid_us_state IS NOT NULL OR valid_us_state_abv IS NOT NULL, false))::BIGINT AS both_failing FROM checked
UNION ALL
SELECT 'state_completeness' AS rule_a, 'years_driving_validity' AS rule_b, count(*) FILTER (WHERE NOT coalesce(state IS NOT NULL, false) AND NOT coalesce(years_driving >= 0 AND years_driving < age, false))::BIGINT AS both_failing FROM checked
UNION ALL
SELECT 'state_validity' AS rule_a, 'years_driving_validity' AS rule_b, count(*) FILTER (WHERE NOT coalesce(valid_us_state IS NOT NULL OR valid_us_state_abv IS NOT NULL, false) AND NOT coalesce(years_driving >= 0 AND years_driving < age, false))::BIGINT AS both_failing FROM checked
