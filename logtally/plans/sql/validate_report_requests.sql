WITH r AS (SELECT *, split_part(input_glob, '*', 1) AS prefix FROM report_runs),
c AS (
    SELECT run_id,
           CASE WHEN interval_s IS NULL OR interval_s < 1 THEN 'interval_s must be at least 1'
                WHEN levels IS NOT NULL AND len(levels) = 0 THEN 'levels is an empty list'
                WHEN levels IS NOT NULL AND list_count(levels) < len(levels) THEN 'levels holds a null name'
                WHEN error_level IS NOT NULL AND error_level = '' THEN 'error_level is empty'
                WHEN starts_with(out_dir, prefix) OR starts_with(prefix, out_dir) THEN 'output folder overlaps the input'
           END AS reason
    FROM r)
SELECT run_id, reason IS NULL AS valid, reason FROM c
