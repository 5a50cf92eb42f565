-- Each flattened user as one JSON object text, nulls kept.
{parsed_users}
SELECT request_id,
       CAST(json_object('firstname', firstname, 'lastname', lastname, 'country', country,
                        'username', username, 'password', password, 'email', email) AS VARCHAR) AS doc
FROM parsed WHERE has_user
