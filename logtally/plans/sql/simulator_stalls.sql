SELECT host, prev AS gap_start, ts AS gap_end, CAST(floor(epoch_us(ts - prev) / 1000000) AS BIGINT) AS gap_s
FROM (SELECT host, ts, lag(ts) OVER (PARTITION BY host ORDER BY ts) AS prev FROM log_records)
WHERE ts - prev > INTERVAL 60 SECOND
