-- Files whose merge lifts a customer's total above 300, from the spans of files during which a customer holds an amount.
{accepted_changes}
, sendings AS (
  SELECT order_id, customer_id, seq, first_value(amount) OVER w AS amount,
         lead(seq) OVER w AS until, row_number() OVER w AS nth
  FROM changes WHERE order_id IS NOT NULL WINDOW w AS (PARTITION BY order_id ORDER BY seq)
), spans AS (
  SELECT t.customer_id, t.amount, 0 AS since, s.seq AS until
  FROM report_snapshot t LEFT JOIN sendings s ON s.order_id = t.order_id AND s.nth = 1
  UNION ALL
  SELECT s.customer_id, t.amount, s.seq, s.until FROM sendings s JOIN report_snapshot t USING (order_id)
  UNION ALL
  SELECT customer_id, amount, seq, until FROM sendings
  WHERE order_id NOT IN (SELECT order_id FROM report_snapshot WHERE order_id IS NOT NULL)
  UNION ALL
  SELECT customer_id, amount, seq, NULL FROM changes WHERE order_id IS NULL
), moves AS (
  SELECT customer_id, seq, sum(amount) AS change
  FROM (SELECT customer_id, since AS seq, amount FROM spans
        UNION ALL SELECT customer_id, until, -amount FROM spans WHERE until IS NOT NULL)
  WHERE customer_id IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2
), totals AS (
  SELECT customer_id, seq, sum(change) OVER (PARTITION BY customer_id ORDER BY seq) AS total, change FROM moves
)
SELECT CAST(a.landed_at AS DATE) AS landing_day, a.feed_file, t.customer_id, CAST(t.total AS DECIMAL(28,2)) AS total_purchase_amount
FROM totals t JOIN accepted a USING (seq) WHERE t.total > 300 AND t.total - t.change <= 300
