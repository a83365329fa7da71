WITH {delivered_lines}, {parsed_records},
e AS (SELECT host, ts, source FROM records WHERE level = 'ERROR'),
marked AS (
    SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY host ORDER BY ts) IS NULL
                     OR ts - lag(ts) OVER (PARTITION BY host ORDER BY ts) > INTERVAL 60 SECOND THEN 1 ELSE 0 END AS new
    FROM e),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY host ORDER BY ts ROWS UNBOUNDED PRECEDING) AS burst FROM marked)
SELECT host, min(ts) AS start_ts, max(ts) AS end_ts, CAST(count(*) AS BIGINT) AS n_errors,
       CAST(count(DISTINCT source) AS BIGINT) AS sources
FROM numbered GROUP BY host, burst
