SELECT record_id, host, ts, CAST(floor(epoch_us(prior - ts) / 1000) AS BIGINT) AS lag_ms
FROM (SELECT record_id, host, ts,
             max(ts) OVER (PARTITION BY host ORDER BY record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM log_records)
WHERE ts < prior
