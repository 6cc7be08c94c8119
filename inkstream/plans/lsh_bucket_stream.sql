-- One-band bucket of every search record that is a JSON object with title and content keys.
WITH m AS (SELECT "partition", "offset", TRY(decode(value)) AS t FROM topic_messages WHERE topic = 'news_search'),
ok AS (SELECT * FROM m WHERE t IS NOT NULL AND (CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END) AND list_contains(json_keys(t), 'title') AND list_contains(json_keys(t), 'content')),
w AS (SELECT "partition", "offset", json_extract_string(t, '$.title') AS title, json_extract_string(t, '$.content') AS content,
             list_distinct(list_filter(regexp_split_to_array(json_extract_string(t, '$.content'), '[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda x: x <> '')) AS words FROM ok)
SELECT "partition", "offset", 0 AS band, title,
       CASE WHEN content IS NULL THEN NULL
            WHEN len(words) = 0 THEN sha256('')
            ELSE sha256(array_to_string(list_transform(range(10), lambda i: list_min(list_transform(words, lambda x: sha256(x || '_' || CAST(i AS VARCHAR))))), ',')) END AS bucket
FROM w
