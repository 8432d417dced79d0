-- The lookup after one insert-only merge of the proposed rows on the state name.
SELECT state, stateabv FROM state_codes
UNION ALL
SELECT state, stateabv FROM state_updates u
WHERE u.state IS NULL OR u.state NOT IN (SELECT state FROM state_codes WHERE state IS NOT NULL)
