WITH acc AS (
    SELECT source, any_value(host) AS host, any_value(log_date) AS log_date, any_value(layout) AS layout
    FROM log_files WHERE arrived_at IS NOT NULL AND NOT starts_with(regexp_extract(source, '[^/]*$'), '_')
    GROUP BY 1),
firsts AS (
    SELECT source, line_no, line, received_at
    FROM (SELECT *, row_number() OVER (PARTITION BY source, line_no ORDER BY received_at, line) AS rn FROM log_lines)
    WHERE rn = 1)
SELECT f.source, f.line_no, a.host, a.log_date, a.layout, regexp_replace(f.line, '\r$', '') AS line, f.received_at
FROM firsts f JOIN acc a USING (source)
