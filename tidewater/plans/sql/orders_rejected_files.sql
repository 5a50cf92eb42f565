-- Every refused landed file with its fault counts and reason.
{accepted_changes}
SELECT feed_file, landed_at, rows, bad_date_rows, bad_amount_rows, repeated_order_ids,
       concat_ws('; ',
                 CASE WHEN bad_date_rows > 0 THEN CAST(bad_date_rows AS VARCHAR) || ' bad dates' END,
                 CASE WHEN bad_amount_rows > 0 THEN CAST(bad_amount_rows AS VARCHAR) || ' bad amounts' END,
                 CASE WHEN repeated_order_ids > 0 THEN CAST(repeated_order_ids AS VARCHAR) || ' repeated order ids' END)
         AS reason
FROM checks WHERE NOT accepted
