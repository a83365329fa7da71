WITH {delivered_lines}, {space_hits}
SELECT CAST(sec // 3 AS BIGINT) AS bucket, level, CAST(count(*) AS BIGINT) AS n
FROM hits WHERE sec IS NOT NULL AND level = 'ERROR'
GROUP BY 1, 2
