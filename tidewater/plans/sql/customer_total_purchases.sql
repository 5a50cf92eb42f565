-- Total order amount per customer in the report table.
SELECT customer_id, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total_purchase_amount
FROM report_snapshot WHERE customer_id IS NOT NULL GROUP BY customer_id
