-- Shared suffix: the essential report over a table named merged.
, cents AS (
  SELECT customer_id, year(purchase_date) AS yr,
         CAST(sum(amount) * 100 AS HUGEINT) AS c, count(amount) AS n
  FROM merged WHERE customer_id IS NOT NULL AND purchase_date IS NOT NULL GROUP BY 1, 2
), totals AS (
  SELECT customer_id, CAST(coalesce(sum(amount), 0) * 100 AS HUGEINT) AS c
  FROM merged WHERE customer_id IS NOT NULL GROUP BY 1
)
SELECT m.customer_name, m.purchase_date,
       CASE WHEN y.n > 0 THEN CAST(sign(y.c) * ((2 * abs(y.c) + 100 * y.n) // (200 * y.n)) AS DECIMAL(38,0)) END
         AS avg_purchase_per_year,
       CASE WHEN t.c > 30000 THEN CAST(sign(t.c) * ((2 * abs(t.c) + 100) // 200) AS DECIMAL(38,0)) END
         AS total_purchase_amount
FROM merged m
LEFT JOIN cents y ON m.customer_id = y.customer_id AND year(m.purchase_date) = y.yr
LEFT JOIN totals t ON m.customer_id = t.customer_id
