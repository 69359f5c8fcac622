-- Each topic's start map as startingOffsets JSON, partitions in ascending order.
WITH r AS (SELECT topic, "partition", max("offset") + 1 AS r FROM archive_rows GROUP BY topic, "partition"),
s AS (
    SELECT p.topic, p."partition",
           CASE WHEN r.r IS NULL OR r.r < p.earliest_offset THEN p.earliest_offset ELSE r.r END AS start_offset
    FROM partition_offsets p LEFT JOIN r ON p.topic = r.topic AND p."partition" = r."partition")
SELECT topic,
       '{' || to_json(topic) || ':{'
           || string_agg('"' || CAST("partition" AS VARCHAR) || '":' || CAST(start_offset AS VARCHAR), ',' ORDER BY "partition")
           || '}}' AS starting_offsets
FROM s GROUP BY topic
