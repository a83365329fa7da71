WITH {delivered_lines}, {space_hits},
matches AS (
    SELECT level, unnest(regexp_extract_all(line, '([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}', 0)) AS m FROM hits
)
SELECT level, CAST(max(length(m)) AS BIGINT) AS max_len FROM matches GROUP BY 1
