-- Offsets archived more than once, with copies, files and distinct values (null counts as one).
SELECT topic, "partition", "offset",
       count(*) AS copies,
       count(DISTINCT file_name) AS files,
       count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS distinct_values
FROM archive_rows
GROUP BY topic, "partition", "offset"
HAVING count(*) >= 2
