-- Per partition: committed offset, newest offset + 1, pending messages and their broker-time span.
WITH t AS (SELECT DISTINCT "partition", "offset", "timestamp" FROM topic_messages WHERE topic = 'air_temperature'),
c AS (SELECT "partition", arg_max(end_offset, batch_id) AS committed_offset FROM offset_commits WHERE topic = 'air_temperature' GROUP BY ALL),
j AS (SELECT t.*, c.committed_offset, c.committed_offset IS NULL OR t."offset" >= c.committed_offset AS pending FROM t LEFT JOIN c USING ("partition"))
SELECT "partition", any_value(committed_offset) AS committed_offset, max("offset") + 1 AS latest_offset,
       sum(CASE WHEN pending THEN 1 ELSE 0 END) AS lag_messages,
       coalesce((epoch_us(max("timestamp")) - epoch_us(min(CASE WHEN pending THEN "timestamp" END))) / 1000000.0, 0.0) AS lag_seconds
FROM j GROUP BY "partition"
