SELECT source, line_no, line
FROM (SELECT *, row_number() OVER (PARTITION BY source, line_no ORDER BY received_at, line) AS rn FROM log_lines)
WHERE rn = 1 AND line IS NOT NULL AND regexp_matches(line, '(?s)^[0-2][0-3]:[0-5][0-9]:[0-5][0-9].[0-9][0-9][0-9]')
