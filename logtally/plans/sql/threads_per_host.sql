SELECT host, CAST(count(*) AS BIGINT) AS n_records, CAST(count(DISTINCT thread) AS BIGINT) AS n_threads
FROM log_records GROUP BY 1
