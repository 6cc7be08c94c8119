-- One row per article element of every usable response, with its request's feed.
WITH usable AS (SELECT * FROM feed_responses WHERE status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.articles') = 'ARRAY', false) ELSE false END)),
arr AS (SELECT response_id, request_id, received_at, CAST(json_extract(body, '$.articles') AS JSON[]) AS els FROM usable),
el AS (SELECT response_id, request_id, received_at, i - 1 AS position, els[i] AS a
       FROM (SELECT *, generate_subscripts(els, 1) AS i FROM arr))
SELECT el.response_id, el.request_id, q.feed, CAST(el.position AS INTEGER) AS position,
       json_extract_string(a, '$.title') AS title, json_extract_string(a, '$.url') AS url
FROM el JOIN feed_requests q ON q.request_id = el.request_id
