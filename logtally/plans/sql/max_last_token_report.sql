WITH {delivered_lines}, {space_hits},
last_tokens AS (
    SELECT DISTINCT source, line_no, level, regexp_extract(rtrim(line, ' '), '[^ ]*$') AS tok FROM hits
)
SELECT level,
       CAST(max(length(tok) + length(regexp_replace(tok, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) AS BIGINT) AS max_len
FROM last_tokens
GROUP BY 1
