-- Top 10 sources per UTC day by distinct article URLs, ties by source.
WITH m AS (SELECT "timestamp", TRY(decode(value)) AS t FROM topic_messages WHERE topic = 'news_articles'),
d AS (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day,
             CASE WHEN CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END THEN json_extract_string(t, '$.sourceDomain') END AS source,
             CASE WHEN CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END THEN json_extract_string(t, '$.url') END AS url FROM m),
c AS (SELECT day, source, count(DISTINCT url) AS articles FROM d WHERE source IS NOT NULL AND url IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY articles DESC, source) AS rank FROM c)
SELECT day, CAST(rank AS INTEGER) AS rank, source, articles FROM r WHERE rank <= 10
