-- One row per broker position over all topics.
SELECT DISTINCT ON (topic, "partition", "offset") key, value, topic, "partition", "offset", "timestamp", "timestampType" FROM topic_messages
