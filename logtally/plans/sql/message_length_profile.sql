WITH l AS (SELECT level, length(message) AS len FROM log_records),
c AS (SELECT level, len, count(*) OVER (PARTITION BY level ORDER BY len RANGE UNBOUNDED PRECEDING) AS cum,
             count(*) OVER (PARTITION BY level) AS n FROM l)
SELECT level, CAST(max(n) AS BIGINT) AS n, CAST(min(len) AS BIGINT) AS min_len, CAST(max(len) AS BIGINT) AS max_len,
       (SELECT avg(len) FROM l WHERE l.level = c.level) AS avg_len,
       CAST(min(CASE WHEN cum * 2 >= n THEN len END) AS BIGINT) AS p50,
       CAST(min(CASE WHEN cum * 100 >= n * 99 THEN len END) AS BIGINT) AS p99
FROM c GROUP BY level
