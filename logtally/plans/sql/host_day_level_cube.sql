WITH {delivered_lines}, {parsed_records}
SELECT host, CAST(ts AS DATE) AS log_date, level, CAST(count(*) AS BIGINT) AS n
FROM records GROUP BY CUBE (host, CAST(ts AS DATE), level)
