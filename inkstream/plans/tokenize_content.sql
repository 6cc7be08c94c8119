-- Lower-cased article content split at each ASCII whitespace character, trailing empty tokens dropped.
WITH m AS (
  SELECT topic, "partition", "offset", "timestamp", TRY(decode(value)) AS t FROM topic_messages WHERE topic = 'news_articles'
), dec AS (
  SELECT topic, "partition", "offset", "timestamp",
         CASE WHEN obj THEN json_extract_string(t, '$.content') END AS content
  FROM (SELECT *, CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END AS obj FROM m)
),
sp AS (SELECT "partition", "offset", string_split_regex(lower(coalesce(content, 'No Content')), '[ \t\n\x0B\f\r]') AS parts FROM dec),
lastnz AS (SELECT *, coalesce(list_max(list_transform(list_zip(parts, range(1, len(parts) + 1)), lambda z: CASE WHEN z[1] <> '' THEN z[2] END)), 0) AS keep FROM sp)
SELECT "partition", "offset", CASE WHEN len(parts) = 1 AND parts[1] = '' THEN [''] ELSE parts[1:keep] END AS words FROM lastnz
