WITH {valid_counts}
SELECT run_id, file, bucket, level, n FROM valid
