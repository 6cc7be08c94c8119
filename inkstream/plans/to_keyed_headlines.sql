-- Headline-feed elements with title and url as keyed headline records (id = publisher id).
WITH usable AS (SELECT * FROM feed_responses WHERE status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.articles') = 'ARRAY', false) ELSE false END)),
arr AS (SELECT response_id, request_id, received_at, CAST(json_extract(body, '$.articles') AS JSON[]) AS els FROM usable),
el AS (SELECT response_id, request_id, received_at, i - 1 AS position, els[i] AS a
       FROM (SELECT *, generate_subscripts(els, 1) AS i FROM arr))
SELECT el.response_id, CAST(el.position AS INTEGER) AS position, json_extract_string(a, '$.source.id') AS id,
       json_extract_string(a, '$.title') AS headline, json_extract_string(a, '$.url') AS url,
       json_extract_string(a, '$.content') AS content
FROM el JOIN feed_requests q ON q.request_id = el.request_id
WHERE q.feed = 'headlines' AND json_extract_string(a, '$.title') IS NOT NULL AND json_extract_string(a, '$.url') IS NOT NULL
