-- Workload per technician and documented action type, in DuckDB SQL.
WITH work AS (
    SELECT technician_id, technician_action_type, CAST(sum(n) AS BIGINT) AS total, count(*) AS days_worked,
        sum(n) / count(*) AS mean_daily
    FROM (
        SELECT technician_id, technician_action_type, CAST(technician_action_completed_at_local_time AS DATE) AS date, count(*) AS n
        FROM (SELECT DISTINCT * FROM technician_actions
              WHERE technician_action_completed_at_local_time IS NOT NULL
                AND technician_action_type IN ('Battery Swap', 'Rebalance', 'Maintenance'))
        GROUP BY ALL
    ) GROUP BY technician_id, technician_action_type
)
SELECT technician_id, technician_action_type, mean_daily, total, days_worked FROM work
