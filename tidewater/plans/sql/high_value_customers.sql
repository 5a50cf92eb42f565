-- Customers whose total order amount in the report table is above 300.
SELECT customer_id, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total_purchase_amount
FROM report_snapshot WHERE customer_id IS NOT NULL GROUP BY customer_id
HAVING coalesce(sum(amount), 0) > 300
