-- The report table after merging every accepted landed file, where an unmatched
-- order inserts only its customer id and name.
{accepted_changes}
, lasts AS (
  SELECT c.order_id, c.customer_id, c.customer_name FROM changes c
  WHERE c.order_id IN (SELECT order_id FROM report_snapshot WHERE order_id IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY c.order_id ORDER BY c.seq DESC) = 1
), merged AS (
  SELECT t.order_id,
         CASE WHEN l.order_id IS NOT NULL THEN l.customer_id ELSE t.customer_id END AS customer_id,
         CASE WHEN l.order_id IS NOT NULL THEN l.customer_name ELSE t.customer_name END AS customer_name,
         t.purchase_date, t.amount, t.type
  FROM report_snapshot t LEFT JOIN lasts l ON t.order_id = l.order_id
  UNION ALL
  SELECT NULL, customer_id, customer_name, NULL, NULL, NULL FROM changes
  WHERE order_id IS NULL
     OR order_id NOT IN (SELECT order_id FROM report_snapshot WHERE order_id IS NOT NULL)
)
SELECT * FROM merged
