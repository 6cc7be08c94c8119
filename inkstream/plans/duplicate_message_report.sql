-- Groups of byte-identical values re-sent to the same topic, with their first occurrence.
WITH g AS (
  SELECT topic, value, "partition", "offset", "timestamp",
         count(*) OVER (PARTITION BY topic, value) AS copies,
         max("timestamp") OVER (PARTITION BY topic, value) AS last_timestamp,
         row_number() OVER (PARTITION BY topic, value ORDER BY "timestamp", "partition", "offset") AS rn
  FROM topic_messages WHERE value IS NOT NULL
)
SELECT topic, sha256(value) AS value_sha256, copies, "partition" AS first_partition, "offset" AS first_offset,
       last_timestamp
FROM g WHERE rn = 1 AND copies >= 2
