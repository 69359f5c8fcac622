-- The five busiest non-null keys per topic, ties by key bytes.
WITH d AS (SELECT DISTINCT topic, "partition", "offset", key FROM topic_records WHERE key IS NOT NULL),
k AS (SELECT topic, key, count(*) AS records FROM d GROUP BY topic, key),
r AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY records DESC, key ASC) AS rank FROM k)
SELECT topic, CAST(rank AS INTEGER) AS rank, key, records FROM r WHERE rank <= 5
