WITH {delivered_lines}, {space_hits},
counts AS (SELECT sec // 3 AS bucket, level, count(*) AS n FROM hits
           WHERE sec IS NOT NULL AND level = 'ERROR' GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY n DESC, bucket) AS BIGINT) AS position, CAST(n AS BIGINT) AS n,
       CAST(bucket * 3 // 3600 AS VARCHAR) || ':' || CAST((bucket * 3 // 60) % 60 AS VARCHAR) || ':'
       || CAST(bucket * 3 % 60 AS VARCHAR) AS label,
       level
FROM counts
