-- Search articles of every usable response, normalised, repeats kept.
WITH usable AS (SELECT * FROM feed_responses WHERE status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.articles') = 'ARRAY', false) ELSE false END)),
arr AS (SELECT response_id, request_id, received_at, CAST(json_extract(body, '$.articles') AS JSON[]) AS els FROM usable),
el AS (SELECT response_id, request_id, received_at, CAST(i - 1 AS INTEGER) AS position, els[i] AS a
       FROM (SELECT *, generate_subscripts(els, 1) AS i FROM arr)),
fe AS (SELECT el.*, q.feed, q.country, q.category FROM el JOIN feed_requests q ON q.request_id = el.request_id),
ok AS (SELECT * FROM fe WHERE json_extract_string(a, '$.title') IS NOT NULL AND json_extract_string(a, '$.url') IS NOT NULL)
SELECT request_id, response_id, position, json_extract_string(a, '$.articleId') AS article_id, json_extract_string(a, '$.title') AS title,
       json_extract_string(a, '$.description') AS description, json_extract_string(a, '$.content') AS content,
       CASE WHEN regexp_matches(trim(json_extract_string(a, '$.pubDate')), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$')
              THEN try_strptime(regexp_replace(trim(json_extract_string(a, '$.pubDate')), 'Z$', '+00:00'), ['%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%dT%H:%M:%S.%f%z'])
            WHEN regexp_matches(trim(json_extract_string(a, '$.pubDate')), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
              THEN timezone('UTC', try_strptime(replace(trim(json_extract_string(a, '$.pubDate')), 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f']))
            WHEN regexp_matches(trim(json_extract_string(a, '$.pubDate')), '^[A-Za-z]{3}, \d{1,2} [A-Za-z]{3} \d{4} \d{2}:\d{2}:\d{2} GMT$')
              THEN timezone('UTC', try_strptime(regexp_replace(trim(json_extract_string(a, '$.pubDate')), '^[A-Za-z]{3}, ', ''), '%d %b %Y %H:%M:%S GMT')) END AS published_at, json_extract_string(a, '$.url') AS url,
       coalesce(json_extract_string(a, '$.source.domain'), 'N/A') AS source
FROM ok WHERE feed = 'search'
