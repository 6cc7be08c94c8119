-- First and last round, rounds present and best position of each headline URL per country.
WITH usable AS (SELECT * FROM feed_responses WHERE status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.articles') = 'ARRAY', false) ELSE false END)),
arr AS (SELECT response_id, request_id, received_at, CAST(json_extract(body, '$.articles') AS JSON[]) AS els FROM usable),
el AS (SELECT response_id, request_id, received_at, i - 1 AS position, els[i] AS a
       FROM (SELECT *, generate_subscripts(els, 1) AS i FROM arr)),
x AS (SELECT q.country, q.round, el.position, json_extract_string(a, '$.url') AS url
      FROM el JOIN feed_requests q ON q.request_id = el.request_id WHERE q.feed = 'headlines')
SELECT country, url, min(round) AS first_round, max(round) AS last_round, count(DISTINCT round) AS rounds,
       CAST(min(position) AS INTEGER) AS best_position
FROM x WHERE url IS NOT NULL GROUP BY 1, 2
