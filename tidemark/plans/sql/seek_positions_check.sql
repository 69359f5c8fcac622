-- Every requested start offset with its status.
SELECT s.topic, s."partition", s."offset",
       CASE WHEN s."offset" = -2 THEN 'earliest'
            WHEN s."offset" = -1 THEN 'latest'
            WHEN s."offset" < 0 THEN 'invalid'
            WHEN p.topic IS NULL THEN 'unknown'
            WHEN s."offset" < p.earliest_offset THEN 'expired'
            WHEN s."offset" > p.latest_offset THEN 'beyond_end'
            ELSE 'ok' END AS status
FROM seek_positions s LEFT JOIN partition_offsets p ON s.topic = p.topic AND s."partition" = p."partition"
