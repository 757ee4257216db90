-- Distinct broker positions of topic air_temperature.
SELECT DISTINCT ON ("partition", "offset") key, value, topic, "partition", "offset", "timestamp", "timestampType"
FROM topic_messages WHERE topic = 'air_temperature'
