-- One row per (source, line_no): the earliest received copy, one trailing CR removed.
delivered AS (
    SELECT source, line_no, host, received_at, regexp_replace(line, '\r$', '') AS line
    FROM (SELECT *, row_number() OVER (PARTITION BY source, line_no ORDER BY received_at, line) AS rn
          FROM log_lines)
    WHERE rn = 1
)
