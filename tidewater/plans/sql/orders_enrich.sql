-- Every report row with its date, year, yearly mean (six places) and big-spender total.
WITH cents AS (
  SELECT customer_id, year(purchase_date) AS yr,
         CAST(sum(amount) * 100 AS HUGEINT) AS c, count(amount) AS n
  FROM report_snapshot WHERE customer_id IS NOT NULL AND purchase_date IS NOT NULL GROUP BY 1, 2
), totals AS (
  SELECT customer_id, coalesce(sum(amount), 0) AS total
  FROM report_snapshot WHERE customer_id IS NOT NULL GROUP BY 1
), enriched AS (
SELECT r.order_id, r.customer_id, r.customer_name, r.purchase_date, r.amount, r.type,
       CAST(r.purchase_date AS TIMESTAMP) AS date, CAST(year(r.purchase_date) AS INTEGER) AS year,
       CASE WHEN y.n > 0 THEN CAST(CAST(sign(y.c) * ((2 * abs(y.c) * 1000000 + 100 * y.n) // (200 * y.n))
                                     AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(22,6)) END AS avg_purchase_per_year,
       CASE WHEN t.total > 300 THEN CAST(t.total AS DECIMAL(28,2)) END AS total_purchase_amount
FROM report_snapshot r
LEFT JOIN cents y ON r.customer_id = y.customer_id AND year(r.purchase_date) = y.yr
LEFT JOIN totals t ON r.customer_id = t.customer_id
)
SELECT * FROM enriched
