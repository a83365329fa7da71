WITH {valid_counts},
base AS (
    SELECT run_id, file, count(*) AS n_lines,
           sum(CASE WHEN shaped AND bucket IS NOT NULL AND n IS NOT NULL THEN 0 ELSE 1 END) AS n_invalid,
           sum(CASE WHEN shaped AND bucket IS NOT NULL AND n IS NOT NULL AND n < 0 THEN 1 ELSE 0 END) AS n_negative
    FROM counts GROUP BY 1, 2),
rep AS (SELECT run_id, file, count(*) AS k
        FROM (SELECT run_id, file, bucket, level FROM valid GROUP BY ALL HAVING count(*) > 1) GROUP BY 1, 2)
SELECT b.run_id, b.file, CAST(n_lines AS BIGINT) AS n_lines, CAST(n_invalid AS BIGINT) AS n_invalid,
       CAST(n_negative AS BIGINT) AS n_negative, CAST(coalesce(k, 0) AS BIGINT) AS n_repeated_keys
FROM base b LEFT JOIN rep r USING (run_id, file)
