WITH counted AS (SELECT source, count(DISTINCT line_no) AS n FROM log_lines GROUP BY 1),
listed AS (SELECT source, max(arrived_at) AS arrived_at, true AS listed FROM log_files GROUP BY 1),
both_ AS (SELECT coalesce(l.source, c.source) AS source, l.listed, l.arrived_at, coalesce(c.n, 0) AS n
          FROM listed l FULL OUTER JOIN counted c ON l.source = c.source)
SELECT source, CAST(n AS BIGINT) AS n_lines,
       CASE WHEN starts_with(regexp_extract(source, '[^/]*$'), '_') THEN 'marker'
            WHEN listed IS NULL THEN 'unlisted'
            WHEN arrived_at IS NULL THEN 'not_arrived'
            WHEN n = 0 THEN 'empty' ELSE 'ok' END AS status
FROM both_
