-- Per saved topic: matching records and their threshold sentiment split.
WITH m AS (
  SELECT topic, "partition", "offset", "timestamp", TRY(decode(value)) AS t FROM topic_messages WHERE topic = 'news_articles'
), dec AS (
  SELECT topic, "partition", "offset", "timestamp",
         CASE WHEN obj THEN json_extract_string(t, '$.title') END AS title,
         CASE WHEN obj THEN json_extract_string(t, '$.content') END AS content
  FROM (SELECT *, (CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END) AS obj FROM m)
),
pad AS (SELECT "partition", "offset", "timestamp",
              ' ' || array_to_string(regexp_extract_all(lower(coalesce(title, '') || ' ' || coalesce(content, '')), '\p{L}+'), ' ') || ' ' AS p FROM dec),
terms AS (SELECT topic, mode, array_to_string(regexp_extract_all(lower(term), '\p{L}+'), ' ') AS phrase
          FROM (SELECT topic, mode, unnest(terms) AS term FROM watch_topics)),
hits AS (SELECT pad."partition", pad."offset", pad."timestamp", terms.topic, terms.mode,
                phrase <> '' AND contains(pad.p, ' ' || phrase || ' ') AS hit FROM pad, terms),
matched AS (SELECT "partition", "offset", "timestamp", topic FROM hits GROUP BY 1, 2, 3, 4, mode
            HAVING CASE WHEN mode = 'all' THEN bool_and(hit) ELSE bool_or(hit) END),
src AS (SELECT "partition", "offset", coalesce(content, 'No Content') AS text FROM dec),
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
tagg AS (SELECT topic, count(*) AS articles, count(*) FILTER (WHERE polarity > 0.5) AS positive,
               count(*) FILTER (WHERE polarity < -0.5) AS negative, count(*) FILTER (WHERE polarity BETWEEN -0.5 AND 0.5) AS neutral,
               avg(polarity) AS mean_polarity
        FROM matched JOIN pol ON pol."partition" = matched."partition" AND pol."offset" = matched."offset" GROUP BY topic)
SELECT w.topic, coalesce(a.articles, 0) AS articles, coalesce(a.positive, 0) AS positive, coalesce(a.negative, 0) AS negative,
       coalesce(a.neutral, 0) AS neutral, a.mean_polarity FROM watch_topics w LEFT JOIN tagg a ON a.topic = w.topic
