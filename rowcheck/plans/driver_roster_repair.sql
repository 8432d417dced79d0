-- The roster with names, states and phone numbers in one form, equal rows merged, and whether a merged row fails a rule.
WITH codes AS (
  SELECT key, min(stateabv) AS code
  FROM (SELECT lower(trim(state, ' ')) AS key, stateabv FROM state_codes UNION ALL SELECT lower(trim(stateabv, ' ')), stateabv FROM state_codes)
  WHERE stateabv IS NOT NULL GROUP BY key
),
bare AS (
  SELECT *, regexp_replace(regexp_replace(phone_number, '[ ().-]', '', 'g'), '^\+1', '') AS digits FROM taxi_drivers
),
merged AS (
  SELECT trim(regexp_replace(d.driver, ' +', ' ', 'g'), ' ') AS driver, d.age, d.years_driving, coalesce(c.code, d.state) AS state,
         CASE WHEN regexp_full_match(digits, '[0-9]{10}') THEN digits ELSE d.phone_number END AS phone_number, count(*)::BIGINT AS source_rows
  FROM bare d LEFT JOIN codes c ON lower(trim(d.state, ' ')) = c.key
  GROUP BY ALL
)
SELECT driver, age, years_driving, state, phone_number, source_rows,
       NOT (driver IS NOT NULL AND count(*) OVER (PARTITION BY driver) = 1
            AND coalesce(age >= 19 AND age < 100, false)
            AND coalesce(regexp_full_match(phone_number, '[0-9]{10}|\([0-9]{3}\)[0-9]{3}-[0-9]{4}|\([0-9]{3}\) [0-9]{3} - [0-9]{4}|\([0-9]{3}\) [0-9]{3}-[0-9]{4}|[0-9]{3}\.[0-9]{3}\.[0-9]{4}'), false)
            AND coalesce(years_driving >= 0 AND years_driving < age, false)
            AND coalesce(state IN (SELECT state FROM state_codes WHERE state IS NOT NULL UNION SELECT stateabv FROM state_codes WHERE stateabv IS NOT NULL), false)
       ) AS is_quarantined
FROM merged
