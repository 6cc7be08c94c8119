-- Index actions for scored-news lines with an articleID: index 'news', six payload fields, three flags.
WITH l AS (SELECT DISTINCT scan_id, doc FROM store_docs WHERE collection = 'scored_news'),
j AS (SELECT scan_id, doc FROM l WHERE json_valid(doc) AND json_type(doc) = 'OBJECT')
SELECT scan_id, json_extract_string(doc, '$._id."$oid"') AS oid, 'news' AS "index", json_extract_string(doc, '$.articleID') AS id,
       json_extract_string(doc, '$.articleID') AS articleID, json_extract_string(doc, '$.source') AS source,
       json_extract_string(doc, '$.title') AS title, json_extract_string(doc, '$.content') AS content,
       json_extract_string(doc, '$.sentiment_feedback') AS sentiment_feedback,
       CASE WHEN json_type(doc, '$.sentiment') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'INTEGER') THEN CAST(json_extract(doc, '$.sentiment') AS DOUBLE)
            WHEN json_type(doc, '$.sentiment') = 'OBJECT' THEN TRY_CAST(json_extract_string(doc, '$.sentiment."$numberDouble"') AS DOUBLE) END AS sentiment,
       true AS extract_binary_content, true AS reduce_whitespace, true AS run_ml_inference
FROM j WHERE json_extract_string(doc, '$.articleID') IS NOT NULL
