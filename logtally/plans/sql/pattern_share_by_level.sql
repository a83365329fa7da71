WITH {delivered_lines}, {parsed_records}
SELECT level, CAST(count(*) AS BIGINT) AS n_records,
       CAST(sum(CASE WHEN regexp_matches(message, '([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}') THEN 1 ELSE 0 END) AS BIGINT) AS n_with_pattern,
       sum(CASE WHEN regexp_matches(message, '([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}') THEN 1 ELSE 0 END) / count(*) AS share,
       CAST(max(list_max(list_transform(regexp_extract_all(message, '([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}', 0), lambda x: length(x)))) AS BIGINT) AS max_len
FROM records GROUP BY 1
