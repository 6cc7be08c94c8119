-- One row per document line and top-level field with Extended JSON wrappers unwrapped.
WITH l AS (SELECT DISTINCT collection, scan_id, doc FROM store_docs),
j AS (SELECT collection, scan_id, doc, json_extract_string(doc, '$._id."$oid"') AS oid FROM l
      WHERE json_valid(doc) AND json_type(doc) = 'OBJECT'),
f AS (SELECT collection, scan_id, oid, unnest(json_keys(doc)) AS field, doc FROM j),
v AS (SELECT collection, scan_id, oid, field, json_extract(doc, '$."' || field || '"') AS val FROM f),
w AS (SELECT *, json_extract_string(val, '$."$oid"') AS o,
             TRY_CAST(json_extract_string(val, '$."$date"."$numberLong"') AS BIGINT) AS ms,
             TRY_CAST(json_extract_string(val, '$."$numberInt"') AS BIGINT) AS i,
             TRY_CAST(json_extract_string(val, '$."$numberDouble"') AS DOUBLE) AS dbl FROM v)
SELECT DISTINCT collection, scan_id, oid, field,
       CASE WHEN o IS NOT NULL THEN 'string' WHEN ms IS NOT NULL THEN 'string' WHEN i IS NOT NULL THEN 'long'
            WHEN dbl IS NOT NULL THEN 'double' ELSE 'json' END AS kind,
       CASE WHEN o IS NOT NULL THEN o
            WHEN ms IS NOT NULL THEN CASE WHEN ((ms % 1000) + 1000) % 1000 = 0 THEN strftime(make_timestamp(ms * 1000), '%Y-%m-%dT%H:%M:%S')
                                          ELSE strftime(make_timestamp(ms * 1000), '%Y-%m-%dT%H:%M:%S.%f') END
            WHEN i IS NOT NULL THEN CAST(i AS VARCHAR)
            WHEN dbl IS NOT NULL THEN CAST(dbl AS VARCHAR)
            ELSE CAST(val AS VARCHAR) END AS value
FROM w
