-- Checks of every landed file.
{accepted_changes}
SELECT feed_file, landed_at, rows, bad_date_rows, bad_amount_rows, repeated_order_ids, accepted FROM checks
