-- Article records decoded with the four-field schema; invalid UTF-8 or a non-object gives nulls.
WITH m AS (
  SELECT "partition", "offset", key, TRY(decode(value)) AS t
  FROM topic_messages WHERE topic = 'news_articles'
), j AS (
  SELECT *, CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END AS obj FROM m
)
SELECT "partition", "offset", TRY(decode(key)) AS key,
       CASE WHEN obj THEN json_extract_string(t, '$.articleID') END AS articleID,
       CASE WHEN obj THEN json_extract_string(t, '$.title') END AS title,
       CASE WHEN obj THEN json_extract_string(t, '$.content') END AS content,
       CASE WHEN obj THEN json_extract_string(t, '$.sourceDomain') END AS sourceDomain
FROM j
