SELECT p.topic, p."partition", a.next_offset AS lost_from, p.earliest_offset - 1 AS lost_to
FROM partition_offsets p
JOIN (SELECT topic, "partition", max("offset") + 1 AS next_offset FROM archive_rows GROUP BY ALL) a
  ON p.topic = a.topic AND p."partition" = a."partition"
WHERE a.next_offset < p.earliest_offset
