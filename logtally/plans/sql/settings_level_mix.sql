WITH {effective_settings},
pts AS (
    SELECT setting_id,
           list_sort(list_transform(rs, lambda r: {'lo': r.lo, 'hi': r.hi, 'name': r.name})) AS ordered,
           list_sort(list_distinct(list_concat([0.0, 1.0],
               list_transform(rs, lambda r: least(greatest(r.lo, 0.0), 1.0)),
               list_transform(rs, lambda r: least(greatest(r.hi, 0.0), 1.0))))) AS p
    FROM v WHERE valid),
seg AS (SELECT setting_id, ordered, p[i] AS a, p[i + 1] AS b
        FROM pts, LATERAL (SELECT unnest(range(1, len(p))) AS i)),
owned AS (SELECT setting_id, b - a AS w,
                 upper(coalesce(list_filter(ordered, lambda r: r.lo <= (a + b) / 2 AND (a + b) / 2 <= r.hi)[1].name, 'info')) AS level
          FROM seg),
shares AS (SELECT setting_id, level, sum(w) AS p FROM owned GROUP BY 1, 2),
levels AS (SELECT setting_id, unnest(['ERROR', 'WARN', 'DEBUG', 'INFO']) AS level FROM v WHERE valid)
SELECT l.setting_id, l.level, round(coalesce(s.p, 0.0), 12) AS p
FROM levels l LEFT JOIN shares s USING (setting_id, level)
