-- One row per article record and saved topic it matches (phrase, any phrase, all terms).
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
            HAVING CASE WHEN mode = 'all' THEN bool_and(hit) ELSE bool_or(hit) END)
SELECT "partition", "offset", topic FROM matched
