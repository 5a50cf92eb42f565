-- The first user of every response that carries one, six columns.
{parsed_users}
SELECT request_id, firstname, lastname, country, username, password, email FROM parsed WHERE has_user
