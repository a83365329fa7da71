WITH {valid_counts},
rows_ AS (
    SELECT v.run_id,
           CASE string_split(file, '/')[-2] WHEN 'bucket_counts' THEN 'level_distribution'
                                            WHEN 'error_counts' THEN 'error_ranking' END AS report,
           v.bucket, v.level, v.n,
           CAST(v.bucket * r.interval_s // 3600 AS VARCHAR) || ':' || CAST((v.bucket * r.interval_s // 60) % 60 AS VARCHAR)
           || ':' || CAST(v.bucket * r.interval_s % 60 AS VARCHAR) AS label
    FROM valid v JOIN report_runs r ON r.run_id = v.run_id AND r.interval_s >= 1)
SELECT run_id, report,
       CAST(row_number() OVER (PARTITION BY run_id, report ORDER BY
            CASE WHEN report = 'level_distribution' THEN label || '  ' || level END,
            CASE WHEN report = 'level_distribution' THEN n END,
            CASE WHEN report = 'error_ranking' THEN -n END,
            CASE WHEN report = 'error_ranking' THEN bucket END, level, label) AS BIGINT) AS position,
       label, level, n
FROM rows_ WHERE report IS NOT NULL
