-- Per topic partition: offset range, distinct messages, gaps, landed copies, empty payloads, broker time range.
WITH p AS (SELECT topic, "partition", "offset", count(*) AS rows, any_value(value) AS value, min("timestamp") AS ts
           FROM topic_messages GROUP BY ALL)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS messages,
       max("offset") - min("offset") + 1 - count(*) AS gaps, sum(rows) - count(*) AS copies,
       sum(CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 1 ELSE 0 END) AS null_payloads,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM p GROUP BY ALL
