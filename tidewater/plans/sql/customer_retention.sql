-- Customers and amounts by month of first order and months since then.
{accepted_changes}
, firsts AS (
  SELECT * FROM changes WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1
), lasts AS (
  SELECT order_id, customer_id, customer_name FROM changes WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) = 1
), merged AS (
  SELECT t.order_id,
         CASE WHEN l.order_id IS NOT NULL THEN l.customer_id ELSE t.customer_id END AS customer_id,
         CASE WHEN l.order_id IS NOT NULL THEN l.customer_name ELSE t.customer_name END AS customer_name,
         t.purchase_date, t.amount, t.type
  FROM report_snapshot t LEFT JOIN lasts l ON t.order_id = l.order_id
  WHERE t.order_id IS NOT NULL
  UNION ALL
  SELECT f.order_id, l.customer_id, l.customer_name, f.purchase_date, f.amount, f.type
  FROM firsts f JOIN lasts l USING (order_id)
  WHERE f.order_id NOT IN (SELECT order_id FROM report_snapshot WHERE order_id IS NOT NULL)
  UNION ALL
  SELECT order_id, customer_id, customer_name, purchase_date, amount, type
  FROM report_snapshot WHERE order_id IS NULL
  UNION ALL
  SELECT order_id, customer_id, customer_name, purchase_date, amount, type
  FROM changes WHERE order_id IS NULL
)
, bought AS (
  SELECT customer_id, amount, date_trunc('month', purchase_date) AS month,
         min(date_trunc('month', purchase_date)) OVER (PARTITION BY customer_id) AS cohort
  FROM merged WHERE customer_id IS NOT NULL AND purchase_date IS NOT NULL
), sizes AS (SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM bought GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_later,
       any_value(cohort_size) AS cohort_size, count(DISTINCT customer_id) AS customers,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount
FROM bought JOIN sizes USING (cohort) GROUP BY 1, 2
