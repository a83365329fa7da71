WITH s AS (
    SELECT CAST(ts AS DATE) AS log_date,
           epoch_us(ts - CAST(CAST(ts AS DATE) AS TIMESTAMP)) // 1000000 // 300 AS bucket, level
    FROM log_records)
SELECT log_date, CAST(bucket AS BIGINT) AS bucket,
       CAST(bucket * 300 // 3600 AS VARCHAR) || ':' || CAST((bucket * 300 // 60) % 60 AS VARCHAR) || ':'
       || CAST(bucket * 300 % 60 AS VARCHAR) AS label,
       level, CAST(count(*) AS BIGINT) AS n
FROM s GROUP BY 1, 2, 3, 4
