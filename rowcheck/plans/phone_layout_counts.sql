-- Roster rows per phone layout, zero counts included.
WITH c AS (SELECT CASE WHEN phone_number IS NULL THEN 'missing' WHEN regexp_full_match(phone_number, '[0-9]{10}') THEN 'ten_digits' WHEN regexp_full_match(phone_number, '\([0-9]{3}\)[0-9]{3}-[0-9]{4}') THEN 'paren_compact' WHEN regexp_full_match(phone_number, '\([0-9]{3}\) [0-9]{3} - [0-9]{4}') THEN 'paren_spaced' WHEN regexp_full_match(phone_number, '\([0-9]{3}\) [0-9]{3}-[0-9]{4}') THEN 'paren_space' WHEN regexp_full_match(phone_number, '[0-9]{3}\.[0-9]{3}\.[0-9]{4}') THEN 'dotted' ELSE 'invalid' END AS layout FROM taxi_drivers),
l AS (SELECT * FROM (VALUES ('ten_digits'), ('paren_compact'), ('paren_spaced'), ('paren_space'), ('dotted'), ('missing'), ('invalid')) t(layout))
SELECT l.layout, count(c.layout)::BIGINT AS rows FROM l LEFT JOIN c ON l.layout = c.layout GROUP BY l.layout
