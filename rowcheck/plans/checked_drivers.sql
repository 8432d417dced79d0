-- Every roster row with lookup matches and per-name row counts.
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
SELECT * FROM checked
