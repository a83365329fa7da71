WITH {delivered_lines}
SELECT level, CAST(count(*) AS BIGINT) AS n
FROM (SELECT unnest(list_filter(regexp_split_to_array(line, '[ \t\n\r\f]+'),
                                lambda t: t IN ('ERROR', 'WARN', 'INFO', 'DEBUG'))) AS level
      FROM delivered WHERE line IS NOT NULL)
GROUP BY 1
