-- Hourly request health per feed by the UTC hour each request was issued.
WITH r AS (SELECT request_id, status, (status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.articles') = 'ARRAY', false) ELSE false END)) AS usable FROM feed_responses),
per AS (SELECT request_id, count(*) AS attempts, bool_or(usable) AS ok,
               count(*) FILTER (WHERE status = 429) AS rate_limited,
               count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
               count(*) FILTER (WHERE status IS NULL) AS transport_errors,
               count(*) FILTER (WHERE status = 200 AND NOT usable) AS unusable_bodies
        FROM r GROUP BY request_id)
SELECT q.feed, date_trunc('hour', timezone('UTC', q.issued_at)) AS hour, count(*) AS requests,
       CAST(coalesce(sum(p.attempts), 0) AS BIGINT) AS attempts,
       count(*) FILTER (WHERE p.ok) AS ok_requests,
       CAST(coalesce(sum(p.rate_limited), 0) AS BIGINT) AS rate_limited,
       CAST(coalesce(sum(p.server_errors), 0) AS BIGINT) AS server_errors,
       CAST(coalesce(sum(p.transport_errors), 0) AS BIGINT) AS transport_errors,
       CAST(coalesce(sum(p.unusable_bodies), 0) AS BIGINT) AS unusable_bodies,
       count(*) FILTER (WHERE p.attempts > 1) AS retried_requests
FROM feed_requests q LEFT JOIN per p ON p.request_id = q.request_id
GROUP BY 1, 2
