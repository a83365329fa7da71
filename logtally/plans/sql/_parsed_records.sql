-- Record lines of both layouts parsed into typed columns (needs delivered_lines).
parsed AS (
    SELECT source, line_no, host, line,
           regexp_matches(line, '(?s)^(([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][.][0-9]{3}) \[([^\]]*)\] ([^ ]*) +(.*)$') AS ok,
           regexp_extract(line, '(?s)^(([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][.][0-9]{3}) \[([^\]]*)\] ([^ ]*) +(.*)$', 1) AS t,
           regexp_extract(line, '(?s)^(([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][.][0-9]{3}) \[([^\]]*)\] ([^ ]*) +(.*)$', 3) AS thread,
           regexp_extract(line, '(?s)^(([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][.][0-9]{3}) \[([^\]]*)\] ([^ ]*) +(.*)$', 4) AS level,
           regexp_extract(line, '(?s)^(([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][.][0-9]{3}) \[([^\]]*)\] ([^ ]*) +(.*)$', 5) AS rest
    FROM delivered WHERE line IS NOT NULL
),
records AS (
    SELECT source, line_no, host,
           TRY_CAST(string_split(source, '/')[3] || ' ' || t AS TIMESTAMP) AS ts, thread, level,
           CASE WHEN starts_with(rest, '- ') THEN NULL ELSE regexp_extract(rest, '(?s)^([^ ]*) - (.*)$', 1) END AS logger,
           CASE WHEN starts_with(rest, '- ') THEN substr(rest, 3) ELSE regexp_extract(rest, '(?s)^([^ ]*) - (.*)$', 2) END AS message
    FROM parsed
    WHERE ok AND (starts_with(rest, '- ') OR regexp_matches(rest, '(?s)^([^ ]*) - (.*)$'))
)
