WITH files AS (
    SELECT a.topic, a."partition", c.committed_at, max(a."offset") + 1 AS next_offset
    FROM archive_rows a JOIN archive_commits c ON a.file_name = c.file_name
    GROUP BY ALL),
known AS (
    SELECT l.topic, l."partition", l.listed_at, l.earliest_offset, l.latest_offset, max(f.next_offset) AS archived_to
    FROM offset_listings l
    LEFT JOIN files f ON f.topic = l.topic AND f."partition" = l."partition" AND f.committed_at <= l.listed_at
    GROUP BY ALL),
late AS (
    SELECT *, greatest(latest_offset - greatest(coalesce(archived_to, earliest_offset), earliest_offset), 0) AS behind
    FROM known)
SELECT topic, "partition", listed_at, archived_to, behind,
       (lag(behind) OVER w - behind) / ((epoch_us(listed_at) - epoch_us(lag(listed_at) OVER w)) / 3600000000.0) AS caught_up_per_hour
FROM late
WINDOW w AS (PARTITION BY topic, "partition" ORDER BY listed_at)
