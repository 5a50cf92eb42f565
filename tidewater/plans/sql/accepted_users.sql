-- The six columns of every accepted response (the rows the users table gains).
{parsed_users}
SELECT firstname, lastname, country, username, password, email FROM parsed WHERE reason IS NULL
