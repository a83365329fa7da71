WITH {delivered_lines}, {parsed_records},
mentions AS (
    SELECT source, line_no, level, unnest(list_filter(string_split(message, ' '), lambda t: t IN ('ERROR', 'WARN', 'INFO', 'DEBUG'))) AS mentioned
    FROM records)
SELECT level, mentioned, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT (source, line_no)) AS BIGINT) AS n_records
FROM mentions GROUP BY 1, 2
