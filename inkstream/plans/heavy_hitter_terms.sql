-- The 20 most frequent letter tokens of article content per UTC day (exact counts, ties by term).
WITH m AS (
  SELECT topic, "partition", "offset", "timestamp", TRY(decode(value)) AS t FROM topic_messages WHERE topic = 'news_articles'
), dec AS (
  SELECT topic, "partition", "offset", "timestamp",
         CASE WHEN obj THEN json_extract_string(t, '$.content') END AS content
  FROM (SELECT *, CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END AS obj FROM m)
),
toks AS (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, unnest(regexp_extract_all(lower(content), '\p{L}+')) AS term FROM dec WHERE content IS NOT NULL),
c AS (SELECT day, term, count(*) AS estimated_count FROM toks GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY estimated_count DESC, term) AS rk FROM c)
SELECT day, term, estimated_count FROM r WHERE rk <= 20
