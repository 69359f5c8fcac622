-- Per topic partition: deliveries, records, and per-record counts of what the ingest must carry.
WITH per AS (
    SELECT topic, "partition", "offset", count(*) AS deliveries, any_value(value) AS v,
           max(CASE WHEN key IS NULL THEN 1 ELSE 0 END) AS null_key
    FROM topic_records GROUP BY topic, "partition", "offset")
SELECT topic, "partition", sum(deliveries) AS deliveries, count(*) AS records,
       sum(CASE WHEN v IS NULL THEN 1 ELSE 0 END) AS null_values,
       sum(CASE WHEN octet_length(v) = 0 THEN 1 ELSE 0 END) AS empty_values,
       sum(CASE WHEN v IS NOT NULL AND try(decode(v)) IS NULL THEN 1 ELSE 0 END) AS invalid_values,
       sum(CASE WHEN regexp_matches(hex(v), '^(..)*(0A|0D)') THEN 1 ELSE 0 END) AS multiline_values,
       sum(null_key) AS null_keys,
       coalesce(max(octet_length(v)), 0) AS max_value_bytes
FROM per GROUP BY topic, "partition"
