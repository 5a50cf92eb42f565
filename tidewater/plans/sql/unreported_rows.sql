-- Landed order rows that take no part in a merge, with the first reason.
{accepted_changes}
, traced AS (
  SELECT o.*, CASE
           WHEN o.feed_file NOT IN (SELECT feed_file FROM accepted) THEN 'file'
           WHEN coalesce(TRY_CAST(NULLIF(o.amount, '') AS BIGINT), 0) <= 150 THEN 'amount'
           WHEN coalesce(o.customer_id, '') = ''
             OR o.customer_id NOT IN (SELECT customer_id FROM customer_master WHERE customer_id IS NOT NULL)
           THEN 'customer' END AS reason
  FROM order_feed o
)
SELECT feed_file, landed_at, order_id, customer_id, purchase_date, amount, reason
FROM traced WHERE reason IS NOT NULL
