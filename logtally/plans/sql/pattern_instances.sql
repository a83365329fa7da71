WITH {delivered_lines},
m AS (
    SELECT source, line_no, line,
           regexp_extract_all(line, '([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}', 0) AS found,
           regexp_split_to_array(line, '([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}') AS pieces
    FROM delivered WHERE line IS NOT NULL AND regexp_matches(line, '([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}'))
SELECT source, line_no,
       CAST(1 + list_sum(list_transform(pieces[1:i], lambda p: length(p)))
            + coalesce(list_sum(list_transform(found[1:i - 1], lambda p: length(p))), 0) AS BIGINT) AS start,
       found[i] AS instance
FROM (SELECT *, unnest(generate_series(1, len(found))) AS i FROM m)
