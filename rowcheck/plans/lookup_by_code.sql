-- Roster rows with the state when it is a lookup code.
SELECT d.*, c.valid_us_state_abv FROM taxi_drivers d
LEFT JOIN (SELECT DISTINCT stateabv AS valid_us_state_abv FROM state_codes WHERE stateabv IS NOT NULL) c ON d.state = c.valid_us_state_abv
