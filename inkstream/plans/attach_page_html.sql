-- Each headline article URL with its latest recorded fetch.
WITH usable AS (SELECT * FROM feed_responses WHERE status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.articles') = 'ARRAY', false) ELSE false END)),
arr AS (SELECT response_id, request_id, received_at, CAST(json_extract(body, '$.articles') AS JSON[]) AS els FROM usable),
el AS (SELECT response_id, request_id, received_at, CAST(i - 1 AS INTEGER) AS position, els[i] AS a
       FROM (SELECT *, generate_subscripts(els, 1) AS i FROM arr)),
fe AS (SELECT el.*, q.feed, q.country, q.category FROM el JOIN feed_requests q ON q.request_id = el.request_id),
ok AS (SELECT * FROM fe WHERE json_extract_string(a, '$.title') IS NOT NULL AND json_extract_string(a, '$.url') IS NOT NULL),
urls AS (SELECT DISTINCT json_extract_string(a, '$.url') AS url FROM fe WHERE feed = 'headlines' AND json_extract_string(a, '$.url') IS NOT NULL),
p AS (SELECT DISTINCT * FROM fetched_pages),
r AS (SELECT *, count(*) OVER (PARTITION BY url) AS fetches, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM p)
SELECT u.url, coalesce(r.fetches, 0) AS fetches, r.fetch_id, r.fetched_at, r.status, r.html, r.error
FROM urls u LEFT JOIN r ON r.url = u.url AND r.rn = 1
