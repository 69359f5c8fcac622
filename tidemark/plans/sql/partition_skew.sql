-- Per topic: partitions, distinct records, and the busiest partition (lowest number on ties) with its share.
WITH p AS (
    SELECT topic, "partition", count(DISTINCT "offset") AS n FROM topic_records GROUP BY topic, "partition"),
r AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY n DESC, "partition") AS rk,
             sum(n) OVER (PARTITION BY topic) AS total, count(*) OVER (PARTITION BY topic) AS parts FROM p)
SELECT topic, parts AS partitions, total AS records, "partition" AS busiest_partition, n AS busiest_records,
       n / total AS busiest_share
FROM r WHERE rk = 1
