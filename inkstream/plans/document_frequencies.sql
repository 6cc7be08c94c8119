-- Per letter token of article content: records containing it and total occurrences.
WITH m AS (SELECT "partition", "offset", TRY(decode(value)) AS t FROM topic_messages WHERE topic = 'news_articles'),
d AS (SELECT "partition", "offset", CASE WHEN CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END THEN json_extract_string(t, '$.content') END AS content FROM m),
toks AS (SELECT "partition", "offset", unnest(regexp_extract_all(lower(content), '\p{L}+')) AS term FROM d WHERE content IS NOT NULL)
SELECT term, count(DISTINCT ("partition", "offset")) AS doc_freq, count(*) AS occurrences FROM toks GROUP BY term
