-- Daily counts of distinct completed actions per type as written, technician and date, in DuckDB SQL.
SELECT technician_action_type, technician_id, CAST(technician_action_completed_at_local_time AS DATE) AS date, count(*) AS n
FROM (SELECT DISTINCT * FROM technician_actions WHERE technician_action_completed_at_local_time IS NOT NULL)
GROUP BY ALL
