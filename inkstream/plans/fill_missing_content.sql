-- Article content with null (absent, null or malformed) replaced by 'No Content'.
WITH m AS (
  SELECT "partition", "offset", TRY(decode(value)) AS t FROM topic_messages WHERE topic = 'news_articles'
)
SELECT "partition", "offset",
       coalesce(CASE WHEN (CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END) THEN json_extract_string(t, '$.content') END,
                'No Content') AS content
FROM m
