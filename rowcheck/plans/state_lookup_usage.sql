-- Per lookup pair: roster rows matching its name and its code.
WITH p AS (SELECT DISTINCT state, stateabv FROM state_codes),
c AS (SELECT state AS v, count(*) AS n FROM taxi_drivers WHERE state IS NOT NULL GROUP BY state)
SELECT p.state, p.stateabv, coalesce(a.n, 0)::BIGINT AS name_rows, coalesce(b.n, 0)::BIGINT AS code_rows
FROM p LEFT JOIN c a ON p.state = a.v LEFT JOIN c b ON p.stateabv = b.v
