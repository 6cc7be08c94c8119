-- Scored-news lines that cannot be indexed: unparseable, or without an articleID.
WITH l AS (SELECT DISTINCT scan_id, doc FROM store_docs WHERE collection = 'scored_news')
SELECT scan_id, doc,
       CASE WHEN NOT coalesce(CASE WHEN json_valid(doc) THEN json_type(doc) = 'OBJECT' END, false) THEN 'unparseable'
            WHEN json_extract_string(doc, '$.articleID') IS NULL THEN 'missing_articleID' END AS reason
FROM l
WHERE NOT coalesce(CASE WHEN json_valid(doc) THEN json_type(doc) = 'OBJECT' END, false)
   OR json_extract_string(doc, '$.articleID') IS NULL
