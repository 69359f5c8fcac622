-- Per broker partition: restart offset, the broker's end, and the offsets not yet archived.
WITH r AS (SELECT topic, "partition", max("offset") + 1 AS r FROM archive_rows GROUP BY topic, "partition"),
s AS (
    SELECT p.topic, p."partition", p.latest_offset,
           CASE WHEN r.r IS NULL OR r.r < p.earliest_offset THEN p.earliest_offset ELSE r.r END AS start_offset
    FROM partition_offsets p LEFT JOIN r ON p.topic = r.topic AND p."partition" = r."partition")
SELECT topic, "partition", start_offset, latest_offset, greatest(latest_offset - start_offset, 0) AS lag FROM s
