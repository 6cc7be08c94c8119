-- Keyed table by articleID where the latest message (timestamp, partition, offset) wins whole.
WITH m AS (SELECT "partition", "offset", "timestamp", TRY(decode(value)) AS t FROM topic_messages WHERE topic = 'news_articles'),
d AS (SELECT "partition", "offset", "timestamp",
             CASE WHEN CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END THEN json_extract_string(t, '$.articleID') END AS articleID,
             CASE WHEN CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END THEN json_extract_string(t, '$.title') END AS title,
             CASE WHEN CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END THEN json_extract_string(t, '$.content') END AS content,
             CASE WHEN CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END THEN json_extract_string(t, '$.sourceDomain') END AS sourceDomain FROM m),
r AS (SELECT *, row_number() OVER (PARTITION BY articleID ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
      FROM d WHERE articleID IS NOT NULL)
SELECT articleID, title, content, sourceDomain, "partition", "offset" FROM r WHERE rn = 1
