WITH {effective_settings}
SELECT setting_id, valid, CAST(min_len AS INT) AS min_len, CAST(len_span AS INT) AS len_span, frequency, seed, period_ms, pattern,
       CAST(CASE WHEN valid THEN CASE WHEN max_count > 0 THEN max_count ELSE duration_minutes * 60000 // period_ms END END AS BIGINT) AS n
FROM v
