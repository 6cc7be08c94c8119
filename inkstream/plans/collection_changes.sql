-- Inserted, updated and deleted documents between consecutive scans of each collection.
WITH l AS (SELECT DISTINCT collection, scan_id, doc FROM store_docs),
j AS (SELECT collection, scan_id, doc, json_extract_string(doc, '$._id."$oid"') AS oid FROM l
      WHERE json_valid(doc) AND json_type(doc) = 'OBJECT'),
s AS (SELECT collection, scan_id, oid, list_sort(list(sha256(doc))) AS docs FROM j WHERE oid IS NOT NULL GROUP BY 1, 2, 3),
scans AS (SELECT collection, scan_id, lag(scan_id) OVER (PARTITION BY collection ORDER BY scan_id) AS prev_scan
          FROM (SELECT DISTINCT collection, scan_id FROM store_docs)),
pairs AS (SELECT * FROM scans WHERE prev_scan IS NOT NULL),
cur AS (SELECT p.collection, p.scan_id, s.oid, s.docs FROM pairs p JOIN s ON s.collection = p.collection AND s.scan_id = p.scan_id),
prv AS (SELECT p.collection, p.scan_id, s.oid, s.docs FROM pairs p JOIN s ON s.collection = p.collection AND s.scan_id = p.prev_scan),
b AS (SELECT coalesce(c.collection, v.collection) AS collection, coalesce(c.scan_id, v.scan_id) AS scan_id,
             coalesce(c.oid, v.oid) AS oid, c.docs AS cur, v.docs AS prev
      FROM cur c FULL OUTER JOIN prv v ON c.collection = v.collection AND c.scan_id = v.scan_id AND c.oid = v.oid)
SELECT collection, scan_id, oid, CASE WHEN prev IS NULL THEN 'inserted' WHEN cur IS NULL THEN 'deleted' ELSE 'updated' END AS change
FROM b WHERE prev IS NULL OR cur IS NULL OR cur <> prev
