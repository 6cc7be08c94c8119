-- Ten-element SHA-256 MinHash signature of every search record's content words.
WITH m AS (SELECT "partition", "offset", TRY(decode(value)) AS t FROM topic_messages WHERE topic = 'news_search'),
d AS (SELECT "partition", "offset", CASE WHEN CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END THEN json_extract_string(t, '$.content') END AS content FROM m),
w AS (SELECT "partition", "offset", content,
             list_distinct(list_filter(regexp_split_to_array(content, '[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda x: x <> '')) AS words
      FROM d)
SELECT "partition", "offset",
       CASE WHEN content IS NULL THEN NULL
            WHEN len(words) = 0 THEN CAST([] AS VARCHAR[])
            ELSE list_transform(range(10), lambda i: list_min(list_transform(words, lambda x: sha256(x || '_' || CAST(i AS VARCHAR))))) END AS signature
FROM w
