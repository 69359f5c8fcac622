-- Records from each partition's first offset at or after 2026-05-08 00:00 UTC.
WITH s AS (
    SELECT topic, "partition", min("offset") AS start
    FROM topic_records WHERE "timestamp" >= TIMESTAMPTZ '2026-05-08 00:00:00+00'
    GROUP BY topic, "partition")
SELECT r.topic, r."partition", r."offset", r."timestamp"
FROM topic_records r JOIN s ON r.topic = s.topic AND r."partition" = s."partition"
WHERE r."offset" >= s.start
