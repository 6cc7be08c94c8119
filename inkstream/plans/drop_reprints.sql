-- One record per exact content, the earliest by (timestamp, partition, offset); null content kept alone.
WITH m AS (SELECT "partition", "offset", "timestamp", TRY(decode(value)) AS t FROM topic_messages WHERE topic = 'news_articles'),
d AS (SELECT "partition", "offset", "timestamp",
             CASE WHEN CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END THEN json_extract_string(t, '$.articleID') END AS articleID,
             CASE WHEN CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END THEN json_extract_string(t, '$.content') END AS content FROM m),
g AS (SELECT *, count(*) OVER (PARTITION BY content) AS copies,
             row_number() OVER (PARTITION BY content ORDER BY "timestamp", "partition", "offset") AS rn
      FROM d WHERE content IS NOT NULL)
SELECT "partition", "offset", articleID, copies FROM g WHERE rn = 1
UNION ALL
SELECT "partition", "offset", articleID, 1 AS copies FROM d WHERE content IS NULL
