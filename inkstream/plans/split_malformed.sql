-- Search records tagged ok or with the reason they are rejected (bad JSON, missing title or content).
WITH m AS (SELECT "partition", "offset", TRY(decode(value)) AS t FROM topic_messages WHERE topic = 'news_search'),
k AS (SELECT *, CASE WHEN t IS NOT NULL AND (CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END) THEN json_keys(t) END AS keys FROM m),
r AS (SELECT "partition", "offset",
             CASE WHEN keys IS NULL THEN 'malformed'
                  WHEN NOT list_contains(keys, 'title') THEN 'missing_title'
                  WHEN NOT list_contains(keys, 'content') THEN 'missing_content' END AS reason FROM k)
SELECT "partition", "offset", reason IS NULL AS ok, reason FROM r
