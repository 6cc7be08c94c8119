-- The 400 article records with the smallest SHA-256 priority of '42:topic:partition:offset'.
SELECT "partition", "offset", priority
FROM (SELECT "partition", "offset",
             sha256('42:' || topic || ':' || CAST("partition" AS VARCHAR) || ':' || CAST("offset" AS VARCHAR)) AS priority
      FROM topic_messages WHERE topic = 'news_articles')
ORDER BY priority
LIMIT 400
