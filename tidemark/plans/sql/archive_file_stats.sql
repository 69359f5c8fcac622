-- Rows and offset range per archive file.
SELECT file_name, min(topic) AS topic, min("partition") AS "partition", count(*) AS "rows",
       min("offset") AS min_offset, max("offset") AS max_offset
FROM archive_rows
GROUP BY file_name
