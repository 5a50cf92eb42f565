-- Each distinct accepted user, with its number of loads and their first and last time.
{parsed_users}
SELECT firstname, lastname, country, username, password, email, count(*) AS loads,
       min(requested_at) AS first_loaded_at, max(requested_at) AS last_loaded_at
FROM parsed WHERE reason IS NULL GROUP BY ALL
