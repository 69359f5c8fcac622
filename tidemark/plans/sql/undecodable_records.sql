-- Records whose key or value bytes are not valid UTF-8.
WITH r AS (
    SELECT DISTINCT topic, "partition", "offset",
           key IS NOT NULL AND try(decode(key)) IS NULL AS bad_key,
           value IS NOT NULL AND try(decode(value)) IS NULL AS bad_value
    FROM topic_records)
SELECT topic, "partition", "offset",
       CASE WHEN bad_key AND bad_value THEN 'both' WHEN bad_key THEN 'key' ELSE 'value' END AS bad_field
FROM r WHERE bad_key OR bad_value
