-- The report table's rows as stored, every column.
SELECT order_id, customer_id, customer_name, purchase_date, amount, type FROM report_snapshot
