-- Greatest difference between the running shares of a column's values in a month and the month before.
WITH v AS (
  UNPIVOT (SELECT date_trunc('month', ingested_at)::DATE AS m, trip_distance::DOUBLE AS trip_distance, fare_amount, pickup_zip::DOUBLE AS pickup_zip,
                  dropoff_zip::DOUBLE AS dropoff_zip FROM taxi_trips)
  ON trip_distance, fare_amount, pickup_zip, dropoff_zip INTO NAME c VALUE x
),
n AS (SELECT c, m, x, count(*) AS n FROM v WHERE NOT isnan(x) GROUP BY ALL),
both_months AS (
  SELECT c, m, x, sum(a) AS a, sum(b) AS b FROM (
    SELECT c, m, x, n AS a, 0 AS b FROM n UNION ALL SELECT c, (m + INTERVAL 1 MONTH)::DATE, x, 0, n FROM n)
  GROUP BY ALL
),
r AS (
  SELECT c, m, sum(a) OVER w AS ra, sum(b) OVER w AS rb, sum(a) OVER (PARTITION BY c, m) AS ta, sum(b) OVER (PARTITION BY c, m) AS tb
  FROM both_months WINDOW w AS (PARTITION BY c, m ORDER BY x)
)
SELECT c AS column_name, m AS arrival_month, ta::BIGINT AS month_values, tb::BIGINT AS previous_values,
       CASE WHEN tb > 0 THEN max(abs(ra / ta - rb / tb)) END AS drift
FROM r WHERE ta > 0 GROUP BY c, m, ta, tb
