-- Pass and fail counts of the five line-item rules over line items left-joined to orders.
WITH j AS (
  SELECT l.l_quantity, l.l_extendedprice, l.l_shipdate, o.o_orderkey, o.o_orderdate,
         CASE WHEN l.l_orderkey IS NULL OR l.l_linenumber IS NULL THEN NULL
              ELSE count(*) OVER (PARTITION BY l.l_orderkey, l.l_linenumber) END AS line_entries
  FROM lineitem l LEFT JOIN orders o ON o.o_orderkey = l.l_orderkey
),
s AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE l_quantity > 0 AND l_quantity < 50) AS p_quantity_validity,
         count(*) FILTER (WHERE l_extendedprice = round(l_extendedprice, 2)) AS p_price_precision,
         count(*) FILTER (WHERE l_shipdate > o_orderdate) AS p_ship_after_order,
         count(*) FILTER (WHERE line_entries = 1) AS p_line_uniqueness,
         count(*) FILTER (WHERE o_orderkey IS NOT NULL) AS p_order_known
  FROM j
)
SELECT 'lineitem' AS dataset, 'quantity_validity' AS expectation, p_quantity_validity::BIGINT AS passing_records, (n - p_quantity_validity)::BIGINT AS failing_records FROM s
UNION ALL
SELECT 'lineitem' AS dataset, 'price_precision' AS expectation, p_price_precision::BIGINT AS passing_records, (n - p_price_precision)::BIGINT AS failing_records FROM s
UNION ALL
SELECT 'lineitem' AS dataset, 'ship_after_order' AS expectation, p_ship_after_order::BIGINT AS passing_records, (n - p_ship_after_order)::BIGINT AS failing_records FROM s
UNION ALL
SELECT 'lineitem' AS dataset, 'line_uniqueness' AS expectation, p_line_uniqueness::BIGINT AS passing_records, (n - p_line_uniqueness)::BIGINT AS failing_records FROM s
UNION ALL
SELECT 'lineitem' AS dataset, 'order_known' AS expectation, p_order_known::BIGINT AS passing_records, (n - p_order_known)::BIGINT AS failing_records FROM s
