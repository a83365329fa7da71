WITH {delivered_lines}, {parsed_records},
shaped AS (
    SELECT d.host,
           CASE WHEN d.line IS NULL THEN 'null'
                WHEN r.line_no IS NOT NULL AND r.logger IS NOT NULL THEN 'record_b'
                WHEN r.line_no IS NOT NULL THEN 'record_a'
                WHEN regexp_matches(d.line, '^(\t|Caused by: )') THEN 'continuation'
                WHEN regexp_matches(d.line, '^ *$') THEN 'blank'
                WHEN regexp_matches(d.line, '^[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}\t') THEN 'tabbed'
                ELSE 'other' END AS shape
    FROM delivered d LEFT JOIN records r USING (source, line_no))
SELECT host, shape, CAST(count(*) AS BIGINT) AS n FROM shaped GROUP BY 1, 2
