-- Every delivered record, unchanged.
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType", headers FROM topic_records
