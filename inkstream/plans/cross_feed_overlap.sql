-- URLs seen in both the headline feed and the article topic, with first sightings and counts.
WITH usable AS (SELECT * FROM feed_responses WHERE status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.articles') = 'ARRAY', false) ELSE false END)),
arr AS (SELECT response_id, request_id, received_at, CAST(json_extract(body, '$.articles') AS JSON[]) AS els FROM usable),
el AS (SELECT response_id, request_id, received_at, i - 1 AS position, els[i] AS a
       FROM (SELECT *, generate_subscripts(els, 1) AS i FROM arr)),
feed AS (SELECT json_extract_string(a, '$.url') AS url, min(el.received_at) AS first_feed_at, count(*) AS feed_count
         FROM el JOIN feed_requests q ON q.request_id = el.request_id
         WHERE q.feed = 'headlines' AND json_extract_string(a, '$.url') IS NOT NULL GROUP BY 1),
m AS (SELECT "timestamp", TRY(decode(value)) AS t FROM topic_messages WHERE topic = 'news_articles'),
topic AS (SELECT url, min("timestamp") AS first_topic_at, count(*) AS topic_count
          FROM (SELECT "timestamp", CASE WHEN (CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END)
                                         THEN json_extract_string(t, '$.url') END AS url FROM m)
          WHERE url IS NOT NULL GROUP BY 1)
SELECT f.url, f.first_feed_at, t.first_topic_at, f.feed_count, t.topic_count FROM feed f JOIN topic t ON t.url = f.url
