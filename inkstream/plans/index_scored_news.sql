-- Scored-news index keyed by articleID: latest (scan_id, scanned_at, doc) wins, whitespace reduced.
WITH l AS (SELECT scan_id, doc, min(scanned_at) AS scanned_at FROM store_docs WHERE collection = 'scored_news' GROUP BY 1, 2),
j AS (SELECT * FROM l WHERE json_valid(doc) AND json_type(doc) = 'OBJECT'),
v AS (SELECT json_extract_string(doc, '$.articleID') AS articleID, json_extract_string(doc, '$.source') AS source,
             regexp_replace(regexp_replace(json_extract_string(doc, '$.title'), '[ \t\n\x0B\f\r]+', ' ', 'g'), '^ | $', '', 'g') AS title,
             regexp_replace(regexp_replace(json_extract_string(doc, '$.content'), '[ \t\n\x0B\f\r]+', ' ', 'g'), '^ | $', '', 'g') AS content,
             CASE WHEN json_type(doc, '$.sentiment') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'INTEGER') THEN CAST(json_extract(doc, '$.sentiment') AS DOUBLE)
                  WHEN json_type(doc, '$.sentiment') = 'OBJECT' THEN TRY_CAST(json_extract_string(doc, '$.sentiment."$numberDouble"') AS DOUBLE) END AS sentiment,
             json_extract_string(doc, '$.sentiment_feedback') AS sentiment_feedback, scan_id, scanned_at, doc FROM j),
r AS (SELECT *, row_number() OVER (PARTITION BY articleID ORDER BY scan_id DESC, scanned_at DESC, doc DESC) AS rn FROM v WHERE articleID IS NOT NULL)
SELECT articleID, source, title, content, sentiment, sentiment_feedback FROM r WHERE rn = 1
