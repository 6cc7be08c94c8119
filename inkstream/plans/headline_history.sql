-- Versioned title history per headline URL; a title change opens a new version.
WITH usable AS (SELECT * FROM feed_responses WHERE status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.articles') = 'ARRAY', false) ELSE false END)),
arr AS (SELECT response_id, request_id, received_at, CAST(json_extract(body, '$.articles') AS JSON[]) AS els FROM usable),
el AS (SELECT response_id, request_id, received_at, i - 1 AS position, els[i] AS a
       FROM (SELECT *, generate_subscripts(els, 1) AS i FROM arr)),
occ AS (SELECT el.response_id, el.received_at, el.position, json_extract_string(a, '$.url') AS url,
               json_extract_string(a, '$.title') AS title
        FROM el JOIN feed_requests q ON q.request_id = el.request_id WHERE q.feed = 'headlines'),
o AS (SELECT * FROM occ WHERE url IS NOT NULL AND title IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(title) OVER w IS NULL OR lag(title) OVER w <> title THEN 1 ELSE 0 END AS new_version
      FROM o WINDOW w AS (PARTITION BY url ORDER BY received_at, response_id, position)),
v AS (SELECT *, sum(new_version) OVER (PARTITION BY url ORDER BY received_at, response_id, position) AS version FROM f),
g AS (SELECT url, version, arg_min(title, (received_at, response_id, position)) AS title, min(received_at) AS valid_from,
             count(*) AS occurrences FROM v GROUP BY 1, 2)
SELECT url, CAST(version AS INTEGER) AS version, title, valid_from,
       lead(valid_from) OVER (PARTITION BY url ORDER BY version) AS valid_to, occurrences FROM g
