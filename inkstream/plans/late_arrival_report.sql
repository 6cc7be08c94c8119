-- Records stamped earlier than some record at a lower offset of the same topic partition.
WITH w AS (
  SELECT topic, "partition", "offset", "timestamp",
         max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM topic_messages
)
SELECT topic, "partition", "offset", "timestamp",
       CAST(epoch_us(prior) - epoch_us("timestamp") AS DOUBLE) / 1000000.0 AS lateness_seconds
FROM w WHERE "timestamp" < prior
