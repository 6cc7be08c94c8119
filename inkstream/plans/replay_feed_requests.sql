-- Each request's final recorded attempt (received_at, then response_id) and its attempt count.
WITH r AS (
  SELECT *, count(*) OVER (PARTITION BY request_id) AS attempts,
         row_number() OVER (PARTITION BY request_id ORDER BY received_at DESC, response_id DESC) AS rn
  FROM feed_responses
)
SELECT q.request_id, q.feed, coalesce(r.attempts, 0) AS attempts, r.status, r.body, r.error
FROM feed_requests q LEFT JOIN r ON r.request_id = q.request_id AND r.rn = 1
