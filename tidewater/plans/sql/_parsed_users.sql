-- Shared prefix: every response with its first user's six fields and refusal reason.
WITH base AS (
  SELECT request_id, requested_at, status, body,
         status = 200 AS ok,
         coalesce(json_type(body) = 'OBJECT', false) AS is_object
  FROM (SELECT request_id, requested_at, status,
               CASE WHEN coalesce(json_valid(body), false) THEN body END AS body
        FROM api_responses)
), withres AS (
  SELECT *, is_object AND coalesce(json_type(body, '$.results') = 'ARRAY'
                                   AND json_array_length(body, '$.results') > 0, false) AS has_results
  FROM base
), parsed AS (
  SELECT request_id, requested_at, status,
         ok AND has_results AS has_user,
         CASE WHEN ok AND has_results THEN json_extract_string(body, '$.results[0].name.first') END AS firstname,
         CASE WHEN ok AND has_results THEN json_extract_string(body, '$.results[0].name.last') END AS lastname,
         CASE WHEN ok AND has_results THEN json_extract_string(body, '$.results[0].location.country') END AS country,
         CASE WHEN ok AND has_results THEN json_extract_string(body, '$.results[0].login.username') END AS username,
         CASE WHEN ok AND has_results THEN json_extract_string(body, '$.results[0].login.password') END AS password,
         CASE WHEN ok AND has_results THEN json_extract_string(body, '$.results[0].email') END AS email,
         CASE WHEN NOT ok THEN 'status'
              WHEN NOT is_object THEN 'malformed'
              WHEN NOT has_results THEN 'no_results'
              WHEN NOT (coalesce(json_type(body, '$.results[0].name.first') = 'VARCHAR', false)
                    AND coalesce(json_type(body, '$.results[0].name.last') = 'VARCHAR', false)
                    AND coalesce(json_type(body, '$.results[0].location.country') = 'VARCHAR', false)
                    AND coalesce(json_type(body, '$.results[0].login.username') = 'VARCHAR', false)
                    AND coalesce(json_type(body, '$.results[0].login.password') = 'VARCHAR', false)
                    AND coalesce(json_type(body, '$.results[0].email') = 'VARCHAR', false))
                THEN 'missing_field'
         END AS reason
  FROM withres
)
