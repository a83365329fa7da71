WITH RECURSIVE errors AS (SELECT DISTINCT host, date_trunc('minute', ts) AS minute FROM log_records WHERE level = 'ERROR'),
links AS (SELECT a.host AS a, b.host AS b FROM errors a JOIN errors b USING (minute) GROUP BY 1, 2 HAVING count(*) >= 3 OR a.host = b.host),
reached AS (SELECT DISTINCT host, host AS other FROM errors UNION SELECT r.host, l.b FROM reached r JOIN links l ON l.a = r.other),
found AS (SELECT host, min(other) AS component FROM reached GROUP BY host)
SELECT host, component, count(*) OVER (PARTITION BY component) AS size FROM found
