WITH {delivered_lines}, {space_hits},
counts AS (
    SELECT host, CAST(string_split(source, '/')[3] AS DATE) AS log_date, sec // 60 AS bucket, count(*) AS n
    FROM hits WHERE sec IS NOT NULL AND level = 'ERROR' GROUP BY 1, 2, 3),
ranked AS (SELECT *, row_number() OVER (PARTITION BY host ORDER BY n DESC, log_date, bucket) AS rk FROM counts)
SELECT host, CAST(rk AS BIGINT) AS rank, log_date,
       CAST(bucket * 60 // 3600 AS VARCHAR) || ':' || CAST((bucket * 60 // 60) % 60 AS VARCHAR) || ':'
       || CAST(bucket * 60 % 60 AS VARCHAR) AS label,
       CAST(n AS BIGINT) AS n
FROM ranked WHERE rk <= 10
