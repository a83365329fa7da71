-- Saved count lines with their parsed fields; valid lines read `B L,N` within 64-bit range.
counts AS (
    SELECT run_id, file, line,
           TRY_CAST(regexp_extract(regexp_replace(line, '\r$', ''), '^([0-9]+) ([^ ,]+),(-?[0-9]+)$', 1) AS BIGINT) AS bucket,
           regexp_extract(regexp_replace(line, '\r$', ''), '^([0-9]+) ([^ ,]+),(-?[0-9]+)$', 2) AS level,
           TRY_CAST(regexp_extract(regexp_replace(line, '\r$', ''), '^([0-9]+) ([^ ,]+),(-?[0-9]+)$', 3) AS BIGINT) AS n,
           regexp_matches(regexp_replace(line, '\r$', ''), '^([0-9]+) ([^ ,]+),(-?[0-9]+)$') AS shaped
    FROM saved_counts
),
valid AS (SELECT * FROM counts WHERE shaped AND bucket IS NOT NULL AND n IS NOT NULL)
