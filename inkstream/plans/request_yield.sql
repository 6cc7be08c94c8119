-- Articles per request, distinct URLs, and URLs no earlier request of the same feed returned.
WITH usable AS (SELECT * FROM feed_responses WHERE status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.articles') = 'ARRAY', false) ELSE false END)),
arr AS (SELECT response_id, request_id, received_at, CAST(json_extract(body, '$.articles') AS JSON[]) AS els FROM usable),
el AS (SELECT response_id, request_id, received_at, i - 1 AS position, els[i] AS a
       FROM (SELECT *, generate_subscripts(els, 1) AS i FROM arr)),
x AS (SELECT el.request_id, q.feed, q.issued_at, json_extract_string(a, '$.url') AS url
      FROM el JOIN feed_requests q ON q.request_id = el.request_id),
firsts AS (SELECT feed, url, arg_min(request_id, (issued_at, request_id)) AS first_request FROM x WHERE url IS NOT NULL GROUP BY 1, 2),
counts AS (SELECT request_id, count(*) AS articles, count(DISTINCT url) AS distinct_urls FROM x GROUP BY 1),
news AS (SELECT first_request AS request_id, count(*) AS new_urls FROM firsts GROUP BY 1)
SELECT q.request_id, q.feed, coalesce(c.articles, 0) AS articles, coalesce(c.distinct_urls, 0) AS distinct_urls,
       coalesce(n.new_urls, 0) AS new_urls
FROM feed_requests q LEFT JOIN counts c ON c.request_id = q.request_id LEFT JOIN news n ON n.request_id = q.request_id
