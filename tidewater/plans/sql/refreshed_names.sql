-- The report table with each customer's current name where there is exactly one.
WITH names AS (
  SELECT customer_id, any_value(n) AS name
  FROM (SELECT DISTINCT customer_id, [customer_name] AS n FROM customer_master)
  GROUP BY customer_id HAVING count(*) = 1
)
SELECT t.order_id, t.customer_id, CASE WHEN n.customer_id IS NULL THEN t.customer_name ELSE n.name[1] END AS customer_name,
       t.purchase_date, t.amount, t.type
FROM report_snapshot t LEFT JOIN names n ON t.customer_id = n.customer_id
