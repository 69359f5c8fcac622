-- Archived records below the broker's earliest offset; the smallest value where copies disagree.
SELECT a.topic, a."partition", a."offset", min(a.value) AS value
FROM archive_rows a JOIN partition_offsets p ON a.topic = p.topic AND a."partition" = p."partition"
WHERE a."offset" < p.earliest_offset
GROUP BY a.topic, a."partition", a."offset"
