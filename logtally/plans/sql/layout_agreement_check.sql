WITH r AS (
    SELECT strftime(ts, '%H:%M:%S.') || lpad(CAST(CAST(floor(microsecond(ts) / 1000) AS INT) % 1000 AS VARCHAR), 3, '0')
           || ' [' || thread || '] ' || CASE WHEN length(level) >= 5 THEN level ELSE rpad(level, 5, ' ') END || ' ' AS head,
           logger, message FROM log_records),
a AS (SELECT unnest(list_filter(regexp_split_to_array(head || '- ' || message, '[ \t\n\r\f]+'),
                                lambda t: t IN ('ERROR', 'WARN', 'INFO', 'DEBUG'))) AS level FROM r),
b AS (SELECT unnest(list_filter(regexp_split_to_array(head || CASE WHEN logger IS NOT NULL THEN logger || ' ' ELSE '' END
                                                     || '- ' || message, '[ \t\n\r\f]+'),
                                lambda t: t IN ('ERROR', 'WARN', 'INFO', 'DEBUG'))) AS level FROM r),
ca AS (SELECT level, count(*) AS n FROM a GROUP BY 1),
cb AS (SELECT level, count(*) AS n FROM b GROUP BY 1)
SELECT coalesce(ca.level, cb.level) AS level, CAST(coalesce(ca.n, 0) AS BIGINT) AS n_a, CAST(coalesce(cb.n, 0) AS BIGINT) AS n_b,
       coalesce(ca.n, 0) = coalesce(cb.n, 0) AS equal
FROM ca FULL OUTER JOIN cb ON ca.level = cb.level
