-- Gaps between neighbouring offsets of each source partition.
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM o)
SELECT topic, "partition", "offset" AS after_offset, nxt AS next_offset, nxt - "offset" - 1 AS missing
FROM n WHERE nxt - "offset" > 1
