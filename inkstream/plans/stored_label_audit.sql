-- Stored scored-news lines whose label disagrees with the threshold rule applied to their stored score.
WITH l AS (SELECT DISTINCT scan_id, doc FROM store_docs WHERE collection = 'scored_news'),
j AS (SELECT scan_id, doc FROM l WHERE json_valid(doc) AND json_type(doc) = 'OBJECT'),
v AS (SELECT scan_id, json_extract_string(doc, '$._id."$oid"') AS oid,
             CASE WHEN json_type(doc, '$.sentiment') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'INTEGER') THEN CAST(json_extract(doc, '$.sentiment') AS DOUBLE)
                  WHEN json_type(doc, '$.sentiment') = 'OBJECT' THEN TRY_CAST(json_extract_string(doc, '$.sentiment."$numberDouble"') AS DOUBLE) END AS sentiment,
             json_extract_string(doc, '$.sentiment_feedback') AS sentiment_feedback FROM j),
e AS (SELECT *, CASE WHEN sentiment IS NULL OR isnan(sentiment) THEN NULL WHEN sentiment > 0.5 THEN 'Positive'
                     WHEN sentiment < -0.5 THEN 'Negative' ELSE 'Neutral' END AS expected FROM v WHERE oid IS NOT NULL)
SELECT scan_id, oid, sentiment, sentiment_feedback, expected FROM e WHERE sentiment_feedback IS DISTINCT FROM expected
