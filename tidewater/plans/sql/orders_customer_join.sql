-- Orders above 150 with a valid or missing date, joined to their customers.
{accepted_changes}
SELECT c.customer_id, c.customer_name, p.order_id, p.purchase_date,
       CAST(p.amount AS DECIMAL(18,2)) AS amount, c.type
FROM parsed p JOIN customer_master c ON p.customer_id = c.customer_id
WHERE p.amount > 150 AND NOT (p.pd_text IS NOT NULL AND p.purchase_date IS NULL)
