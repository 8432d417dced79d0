-- Names that differ only in case or white space, across trips and the roster.
WITH v AS (
  SELECT driver, 1 AS t, 0 AS r FROM taxi_trips WHERE driver IS NOT NULL
  UNION ALL
  SELECT driver, 0, 1 FROM taxi_drivers WHERE driver IS NOT NULL
),
k AS (
  SELECT driver, t, r, lower(regexp_replace(regexp_replace(driver, '^[\t\n\x0B\f\r\p{Z}]+|[\t\n\x0B\f\r\p{Z}]+$', '', 'g'), '[\t\n\x0B\f\r\p{Z}]+', ' ', 'g')) AS name_key FROM v
)
SELECT name_key, list_sort(list_distinct(list(driver))) AS spellings,
       sum(t)::BIGINT AS trip_rows, sum(r)::BIGINT AS roster_rows
FROM k GROUP BY name_key HAVING count(DISTINCT driver) >= 2
