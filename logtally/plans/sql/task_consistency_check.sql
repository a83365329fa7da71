WITH {delivered_lines}, {space_hits},
t1 AS (SELECT level, count(*) AS n FROM hits WHERE sec IS NOT NULL GROUP BY 1),
t3 AS (SELECT level, count(*) AS n
       FROM (SELECT unnest(list_filter(regexp_split_to_array(line, '[ \t\n\r\f]+'),
                                       lambda t: t IN ('ERROR', 'WARN', 'INFO', 'DEBUG'))) AS level
             FROM delivered WHERE line IS NOT NULL) GROUP BY 1),
t4 AS (SELECT DISTINCT level FROM hits),
lv AS (SELECT * FROM (VALUES ('ERROR'), ('WARN'), ('INFO'), ('DEBUG')) AS v(level))
SELECT lv.level, CAST(coalesce(t1.n, 0) AS BIGINT) AS task1,
       CAST(CASE WHEN lv.level = 'ERROR' THEN coalesce(t1.n, 0) END AS BIGINT) AS task2,
       CAST(coalesce(t3.n, 0) AS BIGINT) AS task3, CAST(coalesce(t3.n, 0) - coalesce(t1.n, 0) AS BIGINT) AS extra,
       t4.level IS NOT NULL AS has_max
FROM lv LEFT JOIN t1 USING (level) LEFT JOIN t3 USING (level) LEFT JOIN t4 USING (level)
