-- Files per archived partition now, and after compaction into files of at most a million rows.
SELECT topic, "partition", count(DISTINCT file_name) AS files, count(*) AS "rows",
       count(DISTINCT "offset") AS distinct_offsets,
       CAST(ceil(count(DISTINCT "offset") / 1000000.0) AS BIGINT) AS files_after
FROM archive_rows GROUP BY topic, "partition"
