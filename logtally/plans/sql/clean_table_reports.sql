-- The six outputs over the accepted files' lines, one row per line.
WITH delivered AS (
    SELECT source, line_no, host, received_at, regexp_replace(line, '\r$', '') AS line
    FROM (SELECT *, row_number() OVER (PARTITION BY source, line_no ORDER BY received_at, line) AS rn FROM log_lines)
    WHERE rn = 1 AND source IN (
        SELECT source FROM log_files
        WHERE arrived_at IS NOT NULL AND NOT starts_with(regexp_extract(source, '[^/]*$'), '_'))
), {space_hits},
counts AS (SELECT sec // 3 AS bucket, level, count(*) AS n FROM hits WHERE sec IS NOT NULL GROUP BY 1, 2),
labelled AS (
    SELECT *, CAST(bucket * 3 // 3600 AS VARCHAR) || ':' || CAST((bucket * 3 // 60) % 60 AS VARCHAR) || ':'
              || CAST(bucket * 3 % 60 AS VARCHAR) AS label FROM counts),
totals AS (
    SELECT level, count(*) AS n
    FROM (SELECT unnest(list_filter(regexp_split_to_array(line, '[ \t\n\r\f]+'),
                                    lambda t: t IN ('ERROR', 'WARN', 'INFO', 'DEBUG'))) AS level
          FROM delivered WHERE line IS NOT NULL)
    GROUP BY 1),
last_tokens AS (
    SELECT DISTINCT source, line_no, level, regexp_extract(rtrim(line, ' '), '[^ ]*$') AS tok FROM hits),
maxes AS (
    SELECT level, max(length(tok) + length(regexp_replace(tok, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) AS m
    FROM last_tokens GROUP BY 1),
all_lines AS (
    SELECT 'bucket_counts' AS report, CAST(bucket AS VARCHAR) || ' ' || level || ',' || CAST(n AS VARCHAR) AS line,
           0 AS k1, 0 AS k2 FROM counts
    UNION ALL SELECT 'level_distribution', label || '  ' || level || ',' || CAST(n AS VARCHAR), 0, 0 FROM labelled
    UNION ALL SELECT 'error_counts', CAST(bucket AS VARCHAR) || ' ' || level || ',' || CAST(n AS VARCHAR), 0, 0
              FROM counts WHERE level = 'ERROR'
    UNION ALL SELECT 'error_ranking', CAST(n AS VARCHAR) || ',' || label || '  ' || level, -n, bucket
              FROM labelled WHERE level = 'ERROR'
    UNION ALL SELECT 'level_totals', level || ',' || CAST(n AS VARCHAR), 0, 0 FROM totals
    UNION ALL SELECT 'max_last_token', level || ',' || CAST(m AS VARCHAR), 0, 0 FROM maxes)
SELECT report, CAST(row_number() OVER (PARTITION BY report ORDER BY k1, k2, line) AS BIGINT) AS position, line
FROM all_lines
