WITH {delivered_lines}, {parsed_records},
h AS (SELECT host, date_trunc('hour', ts) AS hour, count(*) AS n_records,
             sum(CASE WHEN level = 'ERROR' THEN 1 ELSE 0 END) AS n_error
      FROM records GROUP BY 1, 2)
SELECT host, hour, CAST(n_records AS BIGINT) AS n_records, CAST(n_error AS BIGINT) AS n_error,
       n_error / n_records AS share,
       sum(n_error) OVER w / sum(n_records) OVER w AS share_24h
FROM h
WINDOW w AS (PARTITION BY host ORDER BY hour RANGE BETWEEN INTERVAL 23 HOUR PRECEDING AND CURRENT ROW)
