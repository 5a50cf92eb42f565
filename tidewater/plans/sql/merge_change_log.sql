-- Orders each accepted file inserts into the report table or gives to another customer.
{accepted_changes}
, sent AS (
  SELECT a.feed_file, a.landed_at, c.order_id, c.customer_id,
         lag(c.customer_id) OVER (PARTITION BY c.order_id ORDER BY c.seq) AS before,
         row_number() OVER (PARTITION BY c.order_id ORDER BY c.seq) AS nth
  FROM changes c JOIN accepted a USING (seq) WHERE c.order_id IS NOT NULL
), compared AS (
  SELECT s.feed_file, s.landed_at, s.order_id, s.customer_id, s.nth, any_value(s.before) AS before,
         count(t.order_id) AS held,
         count(t.order_id) FILTER (WHERE t.customer_id IS DISTINCT FROM s.customer_id) AS others
  FROM sent s LEFT JOIN report_snapshot t ON s.order_id = t.order_id
  GROUP BY ALL
), judged AS (
  SELECT *, CASE WHEN nth > 1 THEN CASE WHEN before <> customer_id THEN 'customer_changed' END
                 WHEN held = 0 THEN 'inserted'
                 WHEN others > 0 THEN 'customer_changed' END AS change
  FROM compared
)
SELECT CAST(landed_at AS DATE) AS landing_day, feed_file, order_id, customer_id, change
FROM judged WHERE change IS NOT NULL
