-- Minutes from opening to completion of each distinct completed action, in DuckDB SQL.
SELECT technician_action_id, technician_id, technician_action_type,
    date_diff('microsecond', technician_action_created_at_local_time, technician_action_completed_at_local_time) / 6e7 AS minutes
FROM (SELECT DISTINCT * FROM technician_actions WHERE technician_action_completed_at_local_time IS NOT NULL)
