-- Publishing sessions per source: records with gaps under 30 minutes.
WITH m AS (
  SELECT topic, "partition", "offset", "timestamp", TRY(decode(value)) AS t FROM topic_messages WHERE topic = 'news_articles'
), dec AS (
  SELECT topic, "partition", "offset", "timestamp",
         CASE WHEN obj THEN json_extract_string(t, '$.sourceDomain') END AS sourceDomain
  FROM (SELECT *, CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END AS obj FROM m)
),
g AS (SELECT sourceDomain AS source, "timestamp" AS ts, lag("timestamp") OVER (PARTITION BY sourceDomain ORDER BY "timestamp") AS prev FROM dec WHERE sourceDomain IS NOT NULL),
f AS (SELECT *, CASE WHEN prev IS NULL OR ts - prev >= INTERVAL 30 minutes THEN 1 ELSE 0 END AS brk FROM g),
s AS (SELECT *, sum(brk) OVER (PARTITION BY source ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT source, min(ts) AS session_start, max(ts) + INTERVAL 30 minutes AS session_end, count(*) AS articles FROM s GROUP BY source, sid
