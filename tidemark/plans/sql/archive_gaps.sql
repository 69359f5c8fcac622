-- Runs of source offsets inside each archived range that the archive lacks.
WITH ranges AS (
    SELECT topic, "partition", min("offset") AS lo, max("offset") AS hi
    FROM archive_rows GROUP BY topic, "partition"),
archived AS (SELECT DISTINCT topic, "partition", "offset" FROM archive_rows),
source AS (
    SELECT DISTINCT r.topic, r."partition", r."offset"
    FROM topic_records r JOIN ranges g ON r.topic = g.topic AND r."partition" = g."partition"
    WHERE r."offset" BETWEEN g.lo AND g.hi),
flagged AS (
    SELECT s.topic, s."partition", s."offset", a."offset" IS NOT NULL AS present
    FROM source s LEFT JOIN archived a
      ON s.topic = a.topic AND s."partition" = a."partition" AND s."offset" = a."offset"),
grouped AS (
    SELECT *, sum(CASE WHEN present THEN 1 ELSE 0 END)
              OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS run
    FROM flagged)
SELECT topic, "partition", min("offset") AS first_missing, max("offset") AS last_missing,
       count(*) AS n_missing
FROM grouped WHERE NOT present
GROUP BY topic, "partition", run
