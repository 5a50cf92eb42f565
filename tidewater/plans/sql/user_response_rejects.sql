-- Every refused response with the first reason it fails.
{parsed_users}
SELECT request_id, status, reason FROM parsed WHERE reason IS NOT NULL
