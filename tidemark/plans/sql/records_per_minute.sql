-- Distinct records per topic per one-minute window of record time.
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_records)
SELECT topic, to_timestamp(floor(epoch("timestamp") / 60) * 60) AS window_start, count(*) AS records
FROM d GROUP BY topic, to_timestamp(floor(epoch("timestamp") / 60) * 60)
