-- One row per space token equal to a level name, with the time read from fixed positions.
hits AS (
    SELECT source, line_no, host, line, level,
           CASE WHEN regexp_matches(line, '^[0-9]{2}[^ ][0-9]{2}[^ ][0-9]{2}')
                THEN CAST(substr(line, 1, 2) AS BIGINT) * 3600 + CAST(substr(line, 4, 2) AS BIGINT) * 60
                     + CAST(substr(line, 7, 2) AS BIGINT) END AS sec
    FROM (SELECT *, unnest(list_filter(string_split(line, ' '), lambda t: t IN ('ERROR', 'WARN', 'INFO', 'DEBUG'))) AS level
          FROM delivered WHERE line IS NOT NULL)
)
