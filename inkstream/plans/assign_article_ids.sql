-- Replay-safe id of every article record: the first 32 hex digits of SHA-256 of its URL.
WITH m AS (SELECT "partition", "offset", TRY(decode(value)) AS t FROM topic_messages WHERE topic = 'news_articles'),
d AS (SELECT "partition", "offset", CASE WHEN CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END THEN json_extract_string(t, '$.url') END AS url FROM m)
SELECT "partition", "offset", url, substr(sha256(url), 1, 32) AS article_key FROM d
