-- Keyed headline records re-encoded as key and a JSON value with explicit nulls.
WITH m AS (SELECT "partition", "offset", TRY(decode(value)) AS t FROM topic_messages WHERE topic = 'news_headlines'),
d AS (SELECT "partition", "offset",
             CASE WHEN (CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END) THEN true ELSE false END AS obj, t FROM m),
f AS (SELECT "partition", "offset",
             CASE WHEN obj THEN json_extract_string(t, '$.id') END AS id, CASE WHEN obj THEN json_extract_string(t, '$.headline') END AS headline,
             CASE WHEN obj THEN json_extract_string(t, '$.url') END AS url, CASE WHEN obj THEN json_extract_string(t, '$.content') END AS content FROM d)
SELECT "partition", "offset", id AS key, CAST(json_object('id', id, 'headline', headline, 'url', url, 'content', content) AS VARCHAR) AS value FROM f
