SELECT level, CAST(rk AS BIGINT) AS rank, record_id, host, CAST(len AS BIGINT) AS length
FROM (SELECT level, record_id, host, length(message) AS len,
             row_number() OVER (PARTITION BY level ORDER BY length(message) DESC, record_id) AS rk FROM log_records)
WHERE rk <= 5
