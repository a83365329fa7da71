SELECT record_id,
       strftime(ts, '%H:%M:%S.') || lpad(CAST(CAST(floor(microsecond(ts) / 1000) AS INT) % 1000 AS VARCHAR), 3, '0')
       || ' [' || thread || '] ' || CASE WHEN length(level) >= 5 THEN level ELSE rpad(level, 5, ' ') END || ' '
       || CASE WHEN logger IS NOT NULL THEN logger || ' ' ELSE '' END || '- ' || message AS line
FROM log_records
