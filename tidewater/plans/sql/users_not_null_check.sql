-- NOT NULL violations per users column among responses that carry a user.
{parsed_users}
, pop AS (SELECT * FROM parsed WHERE has_user)
SELECT 'firstname' AS column_name, count(*) FILTER (WHERE firstname IS NULL) AS null_rows FROM pop
UNION ALL SELECT 'lastname', count(*) FILTER (WHERE lastname IS NULL) FROM pop
UNION ALL SELECT 'country', count(*) FILTER (WHERE country IS NULL) FROM pop
UNION ALL SELECT 'username', count(*) FILTER (WHERE username IS NULL) FROM pop
UNION ALL SELECT 'password', count(*) FILTER (WHERE password IS NULL) FROM pop
UNION ALL SELECT 'email', count(*) FILTER (WHERE email IS NULL) FROM pop
