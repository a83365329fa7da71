WITH {delivered_lines}, {space_hits}
SELECT CAST(string_split(source, '/')[3] AS DATE) AS log_date, CAST(sec // 300 AS BIGINT) AS bucket,
       CAST(sec // 300 * 300 // 3600 AS VARCHAR) || ':' || CAST((sec // 300 * 300 // 60) % 60 AS VARCHAR) || ':'
       || CAST(sec // 300 * 300 % 60 AS VARCHAR) AS label,
       level, CAST(count(*) AS BIGINT) AS n
FROM hits WHERE sec IS NOT NULL GROUP BY 1, 2, 3, 4
