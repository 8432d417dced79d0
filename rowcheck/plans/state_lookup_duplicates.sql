-- Lookup names or codes on more than one lookup row.
SELECT 'state' AS column_name, state AS value, count(*)::BIGINT AS rows FROM state_codes WHERE state IS NOT NULL GROUP BY state HAVING count(*) >= 2
UNION ALL
SELECT 'stateabv', stateabv, count(*)::BIGINT FROM state_codes WHERE stateabv IS NOT NULL GROUP BY stateabv HAVING count(*) >= 2
