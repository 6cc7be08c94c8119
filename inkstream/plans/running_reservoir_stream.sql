-- The 15 search records with the smallest priority, with articleID and title.
WITH m AS (
  SELECT topic, "partition", "offset", "timestamp", TRY(decode(value)) AS t FROM topic_messages WHERE topic = 'news_search'
), dec AS (
  SELECT topic, "partition", "offset", "timestamp",
         CASE WHEN obj THEN json_extract_string(t, '$.articleID') END AS articleID,
         CASE WHEN obj THEN json_extract_string(t, '$.title') END AS title
  FROM (SELECT *, CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END AS obj FROM m)
)
SELECT "partition", "offset", articleID, title FROM dec
ORDER BY sha256('42:' || topic || ':' || CAST("partition" AS VARCHAR) || ':' || CAST("offset" AS VARCHAR)) LIMIT 15
