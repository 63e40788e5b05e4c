-- Vehicle ids used by rides, actions or work orders that the vehicle list lacks, in DuckDB SQL.
WITH used AS (
    SELECT 'rides' AS source, vehicle_id FROM (SELECT DISTINCT * FROM rides)
    UNION ALL SELECT 'technician_actions', vehicle_id FROM (SELECT DISTINCT * FROM technician_actions)
    UNION ALL SELECT 'work_orders', vehicle_id FROM (SELECT DISTINCT * FROM work_orders)
)
SELECT source, vehicle_id, count(*) AS rows FROM used
WHERE vehicle_id IS NOT NULL AND vehicle_id NOT IN (SELECT vehicle_id FROM vehicles)
GROUP BY source, vehicle_id
