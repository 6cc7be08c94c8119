-- Title and content with runs of ASCII whitespace collapsed to one space and trimmed.
WITH m AS (SELECT "partition", "offset", TRY(decode(value)) AS t FROM topic_messages WHERE topic = 'news_articles'),
d AS (SELECT "partition", "offset",
             CASE WHEN CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END THEN json_extract_string(t, '$.title') END AS title,
             CASE WHEN CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END THEN json_extract_string(t, '$.content') END AS content FROM m)
SELECT "partition", "offset",
       regexp_replace(regexp_replace(title, '[ \t\n\x0B\f\r]+', ' ', 'g'), '^ | $', '', 'g') AS title,
       regexp_replace(regexp_replace(content, '[ \t\n\x0B\f\r]+', ' ', 'g'), '^ | $', '', 'g') AS content
FROM d
