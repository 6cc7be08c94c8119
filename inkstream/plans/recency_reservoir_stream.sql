-- The 100-slot recency reservoir of the keyed headline topic.
WITH m AS (
  SELECT topic, "partition", "offset", "timestamp", TRY(decode(value)) AS t FROM topic_messages WHERE topic = 'news_headlines'
), dec AS (
  SELECT topic, "partition", "offset", "timestamp",
         CASE WHEN obj THEN json_extract_string(t, '$.id') END AS id,
         CASE WHEN obj THEN json_extract_string(t, '$.headline') END AS headline
  FROM (SELECT *, CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END AS obj FROM m)
),
n AS (SELECT *, row_number() OVER (ORDER BY "timestamp", "partition", "offset") - 1 AS seq FROM dec),
sl AS (SELECT *, CASE WHEN seq < 100 THEN CAST(seq AS INTEGER) ELSE CAST(CAST(('0x' || substr(sha256('42:' || CAST(seq AS VARCHAR)), 1, 15)) AS HUGEINT) % 100 AS INTEGER) END AS slot FROM n),
r AS (SELECT *, row_number() OVER (PARTITION BY slot ORDER BY seq DESC) AS rn FROM sl)
SELECT slot, seq, "partition", "offset", id, headline FROM r WHERE rn = 1
