-- The report table after merging the latest accepted file, as ``merged``.
{accepted_changes}
, latest AS (SELECT * FROM changes WHERE seq = (SELECT max(seq) FROM accepted))
, firsts AS (
  SELECT * FROM latest WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1
), lasts AS (
  SELECT order_id, customer_id, customer_name FROM latest WHERE order_id IS NOT NULL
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
  FROM latest WHERE order_id IS NULL
)
