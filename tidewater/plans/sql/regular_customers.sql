-- Customers who bought in at least three months of 2022.
SELECT customer_id, count(DISTINCT date_trunc('month', purchase_date)) AS months, count(*) AS orders,
       sum(amount) AS spent, CAST(date_trunc('month', min(purchase_date)) AS DATE) AS first_month
FROM report_snapshot
WHERE customer_id IS NOT NULL AND year(purchase_date) = 2022
GROUP BY customer_id
HAVING months >= 3
