-- Start offsets of a first run: each partition's earliest record.
SELECT topic, "partition", min("offset") AS next_offset FROM topic_records GROUP BY topic, "partition"
