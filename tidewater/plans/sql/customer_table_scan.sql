-- The customers table as stored.
SELECT customer_id, customer_name, type FROM customer_master
