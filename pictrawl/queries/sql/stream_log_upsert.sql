WITH {{merged_log}}
SELECT * EXCLUDE (was_saved) FROM merged_log
