WITH {delivered_lines}, {parsed_records},
lines AS (
    SELECT d.source, d.line_no, d.line, coalesce(r.level = 'ERROR', false) AS is_error
    FROM delivered d LEFT JOIN records r USING (source, line_no)),
errors AS (
    SELECT source, line_no, coalesce(line_no - lag(line_no) OVER (PARTITION BY source ORDER BY line_no) > 11, true) AS starts
    FROM lines WHERE is_error),
blocks AS (
    SELECT source, line_no, max(CASE WHEN starts THEN line_no END) OVER (PARTITION BY source ORDER BY line_no) AS block FROM errors)
SELECT l.source, l.line_no, min(b.block) AS block, l.is_error, l.line
FROM lines l JOIN blocks b ON b.source = l.source AND l.line_no BETWEEN b.line_no - 5 AND b.line_no + 5
GROUP BY l.source, l.line_no, l.is_error, l.line
