-- Index actions for catalogue lines: writers as author (default empty), released as UTC ISO text, runtime as a number.
WITH l AS (SELECT DISTINCT scan_id, doc FROM store_docs WHERE collection = 'catalog'),
j AS (SELECT scan_id, doc, json_extract_string(doc, '$._id."$oid"') AS oid FROM l WHERE json_valid(doc) AND json_type(doc) = 'OBJECT'),
v AS (SELECT *, TRY_CAST(json_extract_string(doc, '$.released."$date"."$numberLong"') AS BIGINT) AS ms FROM j WHERE oid IS NOT NULL)
SELECT scan_id, 'demo' AS "index", oid AS id, json_extract_string(doc, '$.title') AS title,
       coalesce(CAST(json_extract_string(doc, '$.writers[*]') AS VARCHAR[]), CAST([] AS VARCHAR[])) AS author,
       CASE WHEN ms IS NULL THEN NULL
            WHEN ((ms % 1000) + 1000) % 1000 = 0 THEN strftime(make_timestamp(ms * 1000), '%Y-%m-%dT%H:%M:%S')
            ELSE strftime(make_timestamp(ms * 1000), '%Y-%m-%dT%H:%M:%S.%f') END AS release_date,
       TRY_CAST(json_extract_string(doc, '$.runtime."$numberInt"') AS BIGINT) AS runtime,
       CAST(json_extract_string(doc, '$.genres[*]') AS VARCHAR[]) AS genres,
       json_extract_string(doc, '$.plot') AS plot, json_extract_string(doc, '$.fullplot') AS fullplot,
       true AS extract_binary_content, true AS reduce_whitespace, true AS run_ml_inference
FROM v
