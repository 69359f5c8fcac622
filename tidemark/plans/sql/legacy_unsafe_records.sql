-- Records whose decoded payload a default-option flat CSV archive would alter. Works on the
-- bytes: a line break, a first or last character at or below U+0020, and emptiness are all
-- visible in the raw bytes, since replaced or multi-byte characters never fall in that range.
WITH r AS (SELECT DISTINCT topic, "partition", "offset", hex(value) AS h FROM topic_records WHERE value IS NOT NULL)
SELECT topic, "partition", "offset",
       CASE WHEN regexp_matches(h, '^(..)*(0A|0D)') THEN 'line_break'
            WHEN length(h) > 0 AND (substr(h, 1, 2) <= '20' OR substr(h, length(h) - 1, 2) <= '20') THEN 'padded'
            ELSE 'empty' END AS reason
FROM r
WHERE regexp_matches(h, '^(..)*(0A|0D)') OR length(h) = 0
   OR substr(h, 1, 2) <= '20' OR substr(h, length(h) - 1, 2) <= '20'
