-- Messages each committed batch covered, per batch id.
WITH c AS (SELECT DISTINCT batch_id, topic, "partition", end_offset, committed_at FROM offset_commits WHERE topic = 'air_temperature'),
t AS (SELECT DISTINCT "partition", "offset" FROM topic_messages WHERE topic = 'air_temperature'),
f AS (SELECT "partition", min("offset") AS first FROM t GROUP BY ALL),
r AS (SELECT c.batch_id, c."partition", c.end_offset, coalesce(lag(c.end_offset) OVER (PARTITION BY c."partition" ORDER BY c.batch_id), f.first) AS start_offset
      FROM c LEFT JOIN f USING ("partition")),
n AS (SELECT r.batch_id, count(*) AS rows FROM r JOIN t ON t."partition" = r."partition" AND t."offset" >= r.start_offset AND t."offset" < r.end_offset GROUP BY r.batch_id),
b AS (SELECT batch_id, max(committed_at) AS committed_at FROM c GROUP BY batch_id)
SELECT b.batch_id, coalesce(n.rows, 0) AS rows, b.committed_at FROM b LEFT JOIN n USING (batch_id)
