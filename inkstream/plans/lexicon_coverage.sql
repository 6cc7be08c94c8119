-- Share of articles with a polar word and polar words per article, by publisher language.
WITH m AS (
  SELECT topic, "partition", "offset", "timestamp", TRY(decode(value)) AS t FROM topic_messages WHERE topic = 'news_articles'
), dec AS (
  SELECT topic, "partition", "offset", "timestamp",
         CASE WHEN obj THEN json_extract_string(t, '$.sourceDomain') END AS sourceDomain,
         CASE WHEN obj THEN json_extract_string(t, '$.content') END AS content
  FROM (SELECT *, CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END AS obj FROM m)
),
toks AS (SELECT "partition", "offset", sourceDomain, regexp_extract_all(lower(regexp_replace(content, '(?i)n''t', ' not', 'g')), '\p{L}+') AS arr FROM dec WHERE content IS NOT NULL),
polar AS (SELECT word FROM lexicon WHERE kind = 'polar'),
cnt AS (SELECT t."partition", t."offset", t.sourceDomain, (SELECT count(*) FROM unnest(t.arr) u(x) JOIN polar p ON p.word = u.x) AS n FROM toks t)
SELECT coalesce(ns.language, 'unknown') AS language, count(*) AS articles, count(*) FILTER (WHERE n > 0) AS covered,
       CAST(sum(n) AS DOUBLE) / count(*) AS polar_per_article
FROM cnt LEFT JOIN news_sources ns ON ns.domain = cnt.sourceDomain GROUP BY 1
