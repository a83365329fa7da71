WITH h AS (SELECT host, date_trunc('hour', ts) AS hour, sum(CASE WHEN level = 'ERROR' THEN 1 ELSE 0 END) AS e
           FROM log_records GROUP BY 1, 2),
span AS (SELECT host, min(hour) AS lo, max(hour) AS hi FROM h GROUP BY 1),
filled AS (SELECT s.host, g.hour, coalesce(h.e, 0) AS e
           FROM span s, LATERAL (SELECT unnest(generate_series(s.lo, s.hi, INTERVAL 1 HOUR)) AS hour) g
           LEFT JOIN h ON h.host = s.host AND h.hour = g.hour),
st AS (SELECT host, hour, e, count(e) OVER w AS k, avg(e) OVER w AS mean, stddev_pop(e) OVER w AS sd
       FROM filled WINDOW w AS (PARTITION BY host ORDER BY hour ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING))
SELECT host, hour, CAST(e AS BIGINT) AS e, mean, sd FROM st WHERE k >= 12 AND e > mean + 3 * greatest(sd, 1)
