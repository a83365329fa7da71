WITH per_line AS (
    SELECT source, line_no, count(*) AS rows,
           (count(DISTINCT line) + max(CASE WHEN line IS NULL THEN 1 ELSE 0 END)) > 1 AS conflict
    FROM log_lines GROUP BY 1, 2)
SELECT source, CAST(sum(rows) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(sum(rows) - count(*) AS BIGINT) AS n_extra, CAST(sum(CASE WHEN conflict THEN 1 ELSE 0 END) AS BIGINT) AS n_conflicts
FROM per_line GROUP BY 1
