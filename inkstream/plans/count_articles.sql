-- Articles collected per feed and round, with the running total over rounds.
WITH r AS (SELECT request_id, CASE WHEN status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.articles') = 'ARRAY', false) ELSE false END) THEN json_array_length(body, '$.articles') ELSE 0 END AS n FROM feed_responses),
per AS (SELECT q.feed, q.round, CAST(coalesce(sum(r.n), 0) AS BIGINT) AS articles
        FROM feed_requests q LEFT JOIN r ON r.request_id = q.request_id GROUP BY 1, 2)
SELECT feed, round, articles, CAST(sum(articles) OVER (PARTITION BY feed ORDER BY round) AS BIGINT) AS total FROM per
