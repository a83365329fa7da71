WITH {delivered_lines}, {space_hits}
SELECT CAST(w AS BIGINT) AS interval_s, CAST(sec // w AS BIGINT) AS bucket, level, CAST(count(*) AS BIGINT) AS n
FROM hits, (VALUES (60), (300), (3600), (86400)) AS widths(w)
WHERE sec IS NOT NULL GROUP BY 1, 2, 3
