-- Daily counts per topic of malformed records and records lacking a title or content.
WITH m AS (SELECT topic, CAST(timezone('UTC', "timestamp") AS DATE) AS day, TRY(decode(value)) AS t FROM topic_messages),
k AS (SELECT *, CASE WHEN t IS NOT NULL AND (CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END) THEN true ELSE false END AS obj FROM m),
r AS (SELECT topic, day,
             CASE WHEN NOT obj THEN 'malformed'
                  WHEN json_extract_string(t, CASE WHEN topic = 'news_headlines' THEN '$.headline' ELSE '$.title' END) IS NULL THEN 'missing_title'
                  WHEN json_extract_string(t, '$.content') IS NULL THEN 'missing_content' END AS reason FROM k)
SELECT topic, day, count(*) AS records,
       count(*) FILTER (WHERE reason = 'malformed') AS malformed,
       count(*) FILTER (WHERE reason = 'missing_title') AS missing_title,
       count(*) FILTER (WHERE reason = 'missing_content') AS missing_content,
       count(*) FILTER (WHERE reason IS NULL) AS usable
FROM r GROUP BY topic, day
