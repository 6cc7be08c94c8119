-- Every search article, without source, once per target topic.
WITH usable AS (SELECT * FROM feed_responses WHERE status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.articles') = 'ARRAY', false) ELSE false END)),
arr AS (SELECT response_id, request_id, received_at, CAST(json_extract(body, '$.articles') AS JSON[]) AS els FROM usable),
el AS (SELECT response_id, request_id, received_at, CAST(i - 1 AS INTEGER) AS position, els[i] AS a
       FROM (SELECT *, generate_subscripts(els, 1) AS i FROM arr)),
fe AS (SELECT el.*, q.feed, q.country, q.category FROM el JOIN feed_requests q ON q.request_id = el.request_id),
ok AS (SELECT * FROM fe WHERE json_extract_string(a, '$.title') IS NOT NULL AND json_extract_string(a, '$.url') IS NOT NULL),
t AS (SELECT * FROM (VALUES ('search_sample'), ('search_lsh')) v(topic))
SELECT t.topic, response_id, position, json_extract_string(a, '$.articleId') AS articleID, json_extract_string(a, '$.title') AS title,
       json_extract_string(a, '$.description') AS description, json_extract_string(a, '$.content') AS content,
       json_extract_string(a, '$.pubDate') AS publishedDate, json_extract_string(a, '$.url') AS url
FROM ok, t WHERE feed = 'search'
