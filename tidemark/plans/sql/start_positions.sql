-- Start offset and status of every partition the broker lists.
WITH r AS (SELECT topic, "partition", max("offset") + 1 AS r FROM archive_rows GROUP BY topic, "partition")
SELECT p.topic, p."partition",
       CASE WHEN r.r IS NULL OR r.r < p.earliest_offset THEN p.earliest_offset ELSE r.r END AS start_offset,
       CASE WHEN r.r IS NULL THEN 'new'
            WHEN r.r < p.earliest_offset THEN 'expired'
            WHEN r.r > p.latest_offset THEN 'ahead'
            ELSE 'resume' END AS status
FROM partition_offsets p LEFT JOIN r ON p.topic = r.topic AND p."partition" = r."partition"
