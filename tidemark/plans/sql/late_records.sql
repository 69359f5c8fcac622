-- Records more than 10 minutes behind the latest time seen earlier in their partition's log.
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_records),
m AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM d)
SELECT topic, "partition", "offset", "timestamp", epoch_us(prior) - epoch_us("timestamp") AS lateness_us
FROM m WHERE prior IS NOT NULL AND "timestamp" < prior - INTERVAL 10 MINUTE
