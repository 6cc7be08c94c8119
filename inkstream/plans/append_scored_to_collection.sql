-- Scored keyed headlines as appended to the document collection.
WITH m AS (
  SELECT topic, "partition", "offset", "timestamp", TRY(decode(value)) AS t FROM topic_messages WHERE topic = 'news_headlines'
), dec AS (
  SELECT topic, "partition", "offset", "timestamp",
         CASE WHEN obj THEN json_extract_string(t, '$.id') END AS id,
         CASE WHEN obj THEN json_extract_string(t, '$.headline') END AS headline,
         CASE WHEN obj THEN json_extract_string(t, '$.url') END AS url,
         CASE WHEN obj THEN json_extract_string(t, '$.content') END AS content
  FROM (SELECT *, CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END AS obj FROM m)
),
src AS (SELECT "partition", "offset", content AS text FROM dec),
docs AS (
  SELECT "partition", "offset", text,
         regexp_extract_all(lower(regexp_replace(text, '(?i)n''t', ' not', 'g')), '\p{L}+') AS arr
  FROM src
), pos AS (
  SELECT "partition", "offset", arr, generate_subscripts(arr, 1) AS i FROM docs
), hit AS (
  SELECT p."partition", p."offset", p.i, p.arr, lp.milli AS pol, li.milli AS boost
  FROM pos p
  JOIN lexicon lp ON lp.kind = 'polar' AND lp.word = p.arr[p.i]
  LEFT JOIN lexicon li ON li.kind = 'intensifier' AND p.i > 1 AND li.word = p.arr[p.i - 1]
), neg AS (
  SELECT h.*, CASE WHEN boost IS NOT NULL THEN i - 1 ELSE i END AS start FROM hit h
), scored AS (
  SELECT n."partition", n."offset",
         CASE WHEN ln.milli IS NOT NULL
              THEN greatest(-1000000000, least(1000000000, CASE WHEN boost IS NOT NULL THEN CAST(pol AS BIGINT) * boost * 1000 ELSE CAST(pol AS BIGINT) * 1000000 END)) * ln.milli // 1000
              ELSE greatest(-1000000000, least(1000000000, CASE WHEN boost IS NOT NULL THEN CAST(pol AS BIGINT) * boost * 1000 ELSE CAST(pol AS BIGINT) * 1000000 END))
         END AS s
  FROM neg n
  LEFT JOIN lexicon ln ON ln.kind = 'negator' AND n.start > 1 AND ln.word = n.arr[n.start - 1]
), agg AS (
  SELECT "partition", "offset", sum(s) AS total, count(*) AS n FROM scored GROUP BY 1, 2
),
pol AS (
SELECT d."partition", d."offset",
       CASE WHEN d.text IS NULL THEN NULL
            WHEN a.n IS NULL THEN 0.0
            ELSE CAST(a.total AS DOUBLE) / (CAST(a.n AS DOUBLE) * 1000000000.0) END AS polarity
FROM docs d LEFT JOIN agg a ON a."partition" = d."partition" AND a."offset" = d."offset"
),
s AS (SELECT dec.*, pol.polarity FROM dec JOIN pol ON pol."partition" = dec."partition" AND pol."offset" = dec."offset")
SELECT "partition", "offset", id, headline, url, content, polarity AS sentiment_score, CASE WHEN polarity IS NULL OR isnan(polarity) THEN NULL WHEN polarity > 0 THEN 'Positive' WHEN polarity < -0 THEN 'Negative' ELSE 'Neutral' END AS sentiment_category FROM s
