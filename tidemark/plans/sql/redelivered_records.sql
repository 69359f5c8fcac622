-- Records delivered more than once.
SELECT topic, "partition", "offset", count(*) AS deliveries
FROM topic_records GROUP BY topic, "partition", "offset" HAVING count(*) >= 2
