-- The latest catalogue scan as 'demo' index documents, one per _id, with the three ingest flags.
WITH l AS (SELECT collection, scan_id, doc, min(scanned_at) AS scanned_at FROM store_docs WHERE collection = 'catalog' GROUP BY 1, 2, 3),
j AS (SELECT *, json_extract_string(doc, '$._id."$oid"') AS oid FROM l WHERE json_valid(doc) AND json_type(doc) = 'OBJECT'),
v AS (SELECT *, TRY_CAST(json_extract_string(doc, '$.released."$date"."$numberLong"') AS BIGINT) AS ms FROM j WHERE oid IS NOT NULL),
docs AS (SELECT scan_id, scanned_at, doc, oid AS _id, json_extract_string(doc, '$.title') AS title,
       coalesce(CAST(json_extract_string(doc, '$.writers[*]') AS VARCHAR[]), CAST([] AS VARCHAR[])) AS author,
       CASE WHEN ms IS NULL THEN NULL
            WHEN ((ms % 1000) + 1000) % 1000 = 0 THEN strftime(make_timestamp(ms * 1000), '%Y-%m-%dT%H:%M:%S')
            ELSE strftime(make_timestamp(ms * 1000), '%Y-%m-%dT%H:%M:%S.%f') END AS release_date,
       TRY_CAST(json_extract_string(doc, '$.runtime."$numberInt"') AS BIGINT) AS runtime,
       CAST(json_extract_string(doc, '$.genres[*]') AS VARCHAR[]) AS genres,
       json_extract_string(doc, '$.plot') AS plot, json_extract_string(doc, '$.fullplot') AS fullplot FROM v),
last AS (SELECT max(scan_id) AS s FROM store_docs WHERE collection = 'catalog'),
r AS (SELECT docs.*, row_number() OVER (PARTITION BY _id ORDER BY scanned_at DESC, doc DESC) AS rn FROM docs, last WHERE scan_id = last.s)
SELECT _id, title, author, release_date, runtime, genres, plot, fullplot,
       true AS extract_binary_content, true AS reduce_whitespace, true AS run_ml_inference FROM r WHERE rn = 1
