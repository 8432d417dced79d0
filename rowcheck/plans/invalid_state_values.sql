-- Roster states matching no lookup name or code, with row counts.
SELECT state, count(*)::BIGINT AS rows FROM taxi_drivers
WHERE state IS NOT NULL
  AND state NOT IN (SELECT state FROM state_codes WHERE state IS NOT NULL)
  AND state NOT IN (SELECT stateabv FROM state_codes WHERE stateabv IS NOT NULL)
GROUP BY state
