-- Records of listed partitions from their requested offset on (-2 earliest, -1 latest).
SELECT r.topic, r."partition", r."offset", r.value
FROM topic_records r JOIN seek_positions s ON r.topic = s.topic AND r."partition" = s."partition"
WHERE s."offset" = -2 OR (s."offset" <> -1 AND r."offset" >= s."offset")
