-- Reported orders whose date and amount differ from those of the last accepted file that sent them.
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
, sent AS (
  SELECT DISTINCT p.order_id, p.purchase_date AS sent_date, CAST(p.amount AS DECIMAL(18,2)) AS sent_amount, p.feed_file, a.seq
  FROM parsed p JOIN accepted a USING (feed_file)
  WHERE p.order_id IS NOT NULL AND p.purchase_date IS NOT NULL AND p.amount IS NOT NULL
), latest AS (SELECT * FROM sent QUALIFY rank() OVER (PARTITION BY order_id ORDER BY seq DESC) = 1)
SELECT m.order_id, m.customer_id, m.purchase_date, m.amount, l.feed_file, l.sent_date, l.sent_amount
FROM merged m JOIN latest l USING (order_id)
WHERE NOT EXISTS (SELECT 1 FROM latest s
                  WHERE s.order_id = m.order_id AND s.sent_date = m.purchase_date AND s.sent_amount = m.amount)
