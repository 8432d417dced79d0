-- Roster rows with the state when it is a lookup name.
SELECT d.*, n.valid_us_state FROM taxi_drivers d
LEFT JOIN (SELECT DISTINCT state AS valid_us_state FROM state_codes WHERE state IS NOT NULL) n ON d.state = n.valid_us_state
