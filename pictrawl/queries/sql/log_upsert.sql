WITH {{merged_log}}
SELECT * EXCLUDE (update_id, was_saved),
    CASE WHEN update_id IS NULL THEN 'kept' WHEN was_saved THEN 'updated' ELSE 'inserted' END AS merge_action
FROM merged_log
