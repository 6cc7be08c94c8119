-- Feed responses that are not usable, with their request, status, error and a reason.
SELECT response_id, request_id, status, error,
       CASE WHEN status IS NULL THEN 'transport_error'
            WHEN status <> 200 THEN 'http_' || CAST(status AS VARCHAR)
            ELSE 'unusable_body' END AS reason
FROM feed_responses
WHERE NOT coalesce(status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.articles') = 'ARRAY', false) ELSE false END), false)
