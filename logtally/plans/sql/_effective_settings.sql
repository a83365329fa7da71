-- Settings with defaults, effective level ranges (ends ascending) and validity.
s AS (
    SELECT setting_id, greatest(coalesce(min_len, 10), 10) AS min_len, coalesce(len_span, 50) AS len_span,
           CAST(coalesce(frequency, 0.05) AS DOUBLE) AS frequency, seed, CAST(coalesce(period_ms, 1000) AS BIGINT) AS period_ms,
           coalesce(pattern, '([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}') AS pattern,
           coalesce(max_count, 0) AS max_count, coalesce(duration_minutes, 0) AS duration_minutes,
           list_transform(list_filter(ranges, lambda r: r.name IN ('error', 'warn', 'debug', 'info')), lambda r: {
               'name': r.name,
               'lo': CASE WHEN r.lo IS NULL OR r.hi IS NULL THEN NULL ELSE least(r.lo, r.hi) END,
               'hi': CASE WHEN r.lo IS NULL OR r.hi IS NULL THEN NULL ELSE greatest(r.lo, r.hi) END}) AS rs
    FROM generator_settings),
v AS (
    SELECT *, coalesce(
        period_ms >= 0 AND len_span >= 1 AND NOT (max_count = 0 AND period_ms = 0)
        AND len(list_filter(rs, lambda r: r.name = 'error')) = 1 AND len(list_filter(rs, lambda r: r.name = 'warn')) = 1
        AND len(list_filter(rs, lambda r: r.name = 'debug')) = 1 AND len(list_filter(rs, lambda r: r.name = 'info')) = 1
        AND len(list_filter(rs, lambda r: r.lo IS NULL OR r.hi IS NULL)) = 0
        AND len(list_filter(rs, lambda a: len(list_filter(rs, lambda b: b.name <> a.name AND b.lo <= a.lo AND a.hi <= b.hi)) > 0)) = 0,
        false) AS valid
    FROM s)
