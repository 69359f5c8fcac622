-- Health of each archived partition.
SELECT topic, "partition", count(*) AS "rows", count(DISTINCT "offset") AS distinct_offsets,
       min("offset") AS min_offset, max("offset") AS max_offset,
       count(*) - count(DISTINCT "offset") AS repeated_rows, count(DISTINCT file_name) AS files
FROM archive_rows
GROUP BY topic, "partition"
