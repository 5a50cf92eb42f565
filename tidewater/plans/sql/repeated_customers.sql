-- Customers held more than once, and the landed files they make the orders job refuse.
{accepted_changes}
, copies AS (
  SELECT customer_id, count(*) AS copies FROM customer_master GROUP BY customer_id HAVING count(*) > 1
), blocked AS (
  SELECT DISTINCT customer_id, feed_file FROM parsed WHERE order_id IS NOT NULL AND amount > 150
)
SELECT c.customer_id, c.copies, count(f.feed_file) AS blocked_files, coalesce(sum(f.rows), 0) AS blocked_rows
FROM copies c LEFT JOIN blocked b ON b.customer_id = c.customer_id LEFT JOIN files f ON f.feed_file = b.feed_file
GROUP BY c.customer_id, c.copies
