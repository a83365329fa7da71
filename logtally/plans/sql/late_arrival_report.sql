WITH firsts AS (
    SELECT source, line_no, any_value(host) AS host, min(received_at) AS received_at FROM log_lines GROUP BY 1, 2),
d AS (SELECT *, CAST(string_split(source, '/')[3] AS DATE) AS log_date FROM firsts)
SELECT host, log_date, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(sum(CASE WHEN received_at > log_date + INTERVAL 25 HOUR THEN 1 ELSE 0 END) AS BIGINT) AS n_late,
       CAST(max(CASE WHEN received_at > log_date + INTERVAL 25 HOUR
                     THEN floor(epoch_us(received_at - (log_date + INTERVAL 24 HOUR)) / 1000000) END) AS BIGINT) AS max_delay_s
FROM d GROUP BY 1, 2
