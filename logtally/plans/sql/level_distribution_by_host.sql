WITH {delivered_lines}, {space_hits}
SELECT host, CAST(sec // 3600 AS BIGINT) AS bucket, level, CAST(count(*) AS BIGINT) AS n
FROM hits WHERE sec IS NOT NULL GROUP BY 1, 2, 3
