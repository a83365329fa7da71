WITH p AS (SELECT DISTINCT source, line_no FROM log_lines),
s AS (SELECT source, max(line_no) AS mx, min(line_no) AS mn, count(*) AS k FROM p GROUP BY 1),
holes AS (
    SELECT a.source, min(a.line_no + 1) AS hole
    FROM p a LEFT JOIN p b ON a.source = b.source AND b.line_no = a.line_no + 1
    WHERE b.line_no IS NULL GROUP BY 1)
SELECT s.source, s.mx AS max_line_no, CAST(s.k AS BIGINT) AS n_lines, CAST(s.mx - s.k AS BIGINT) AS n_missing,
       CAST(CASE WHEN s.mn > 1 THEN 1 WHEN h.hole <= s.mx THEN h.hole END AS BIGINT) AS first_missing
FROM s LEFT JOIN holes h USING (source)
