WITH {delivered_lines}
SELECT source, line_no, CAST(i - 1 AS BIGINT) AS token_index, tok AS level
FROM (SELECT source, line_no, unnest(string_split(line, ' ')) AS tok,
             unnest(generate_series(1, len(string_split(line, ' ')))) AS i
      FROM delivered WHERE line IS NOT NULL)
WHERE tok IN ('ERROR', 'WARN', 'INFO', 'DEBUG')
