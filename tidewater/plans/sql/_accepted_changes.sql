-- Shared prefix: typed feed, file checks and the merge source of accepted files
-- (seq numbers accepted files by landing time, then name).
WITH feed AS (
  SELECT feed_file, landed_at,
         NULLIF(order_id, '') AS order_id, NULLIF(customer_id, '') AS customer_id,
         NULLIF(purchase_date, '') AS pd_text, NULLIF(amount, '') AS amt_text
  FROM order_feed
), parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(pd_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(pd_text, '%m/%d/%Y') AS DATE) END AS purchase_date,
         CASE WHEN regexp_full_match(amt_text, '-?[0-9]+') THEN TRY_CAST(amt_text AS BIGINT) END AS amount
  FROM feed
), src AS (
  SELECT p.feed_file, c.customer_id, c.customer_name, p.order_id, p.purchase_date,
         CAST(p.amount AS DECIMAL(18,2)) AS amount, c.type
  FROM parsed p JOIN customer_master c ON p.customer_id = c.customer_id
  WHERE p.amount > 150
), files AS (
  SELECT feed_file, min(landed_at) AS landed_at, count(*) AS rows,
         count(*) FILTER (WHERE pd_text IS NOT NULL AND purchase_date IS NULL) AS bad_date_rows,
         count(*) FILTER (WHERE amt_text IS NOT NULL AND amount IS NULL) AS bad_amount_rows
  FROM parsed GROUP BY feed_file
), rep AS (
  SELECT feed_file, count(*) AS repeated_order_ids
  FROM (SELECT feed_file, order_id FROM src WHERE order_id IS NOT NULL
        GROUP BY feed_file, order_id HAVING count(*) > 1)
  GROUP BY feed_file
), checks AS (
  SELECT f.*, coalesce(r.repeated_order_ids, 0) AS repeated_order_ids,
         f.bad_date_rows = 0 AND f.bad_amount_rows = 0 AND coalesce(r.repeated_order_ids, 0) = 0 AS accepted
  FROM files f LEFT JOIN rep r USING (feed_file)
), accepted AS (
  SELECT feed_file, landed_at, row_number() OVER (ORDER BY landed_at, feed_file) AS seq
  FROM checks WHERE accepted
), changes AS (
  SELECT s.order_id, s.customer_id, s.customer_name, s.purchase_date, s.amount, s.type, a.seq
  FROM src s JOIN accepted a USING (feed_file)
)
