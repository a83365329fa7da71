WITH {delivered_lines}, {parsed_records},
tagged AS (
    SELECT d.source, d.line_no, d.line, r.ts, r.line_no IS NOT NULL AS rec, regexp_matches(d.line, '^(\t|Caused by: )') AS cont
    FROM delivered d LEFT JOIN records r USING (source, line_no) WHERE d.line IS NOT NULL),
owned AS (
    SELECT *, max(CASE WHEN NOT cont THEN line_no END) OVER (PARTITION BY source ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS anchor
    FROM tagged),
traces AS (
    SELECT o.source, a.ts, regexp_replace(string_agg(o.line, chr(10) ORDER BY o.line_no), '[0-9]+', '#', 'g') AS signature
    FROM owned o JOIN tagged a ON a.source = o.source AND a.line_no = o.anchor WHERE o.cont AND a.rec
    GROUP BY o.source, o.anchor, a.ts)
SELECT signature, count(*) AS n, count(DISTINCT source) AS n_sources, min(ts) AS first_ts, max(ts) AS last_ts
FROM traces GROUP BY signature
