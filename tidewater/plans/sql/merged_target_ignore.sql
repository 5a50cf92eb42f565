-- The report table after merging every accepted landed file in 'ignore' mode:
-- each non-null order keeps the values of its first appearance.
{accepted_changes}
, firsts AS (
  SELECT * FROM changes WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1
), merged AS (
  SELECT order_id, customer_id, customer_name, purchase_date, amount, type
  FROM report_snapshot WHERE order_id IS NOT NULL
  UNION ALL
  SELECT order_id, customer_id, customer_name, purchase_date, amount, type FROM firsts
  WHERE order_id NOT IN (SELECT order_id FROM report_snapshot WHERE order_id IS NOT NULL)
  UNION ALL
  SELECT order_id, customer_id, customer_name, purchase_date, amount, type
  FROM report_snapshot WHERE order_id IS NULL
  UNION ALL
  SELECT order_id, customer_id, customer_name, purchase_date, amount, type
  FROM changes WHERE order_id IS NULL
)
SELECT * FROM merged
