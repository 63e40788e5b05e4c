-- Daily work orders opened, zero-minute and unknown-minute orders, minutes and vehicles, in DuckDB SQL.
SELECT CAST(work_order_created_at_local_time AS DATE) AS date, count(*) AS orders,
    count(*) FILTER (WHERE sum_minutes_spent_on_work_order = 0) AS zero_minute,
    count(*) FILTER (WHERE sum_minutes_spent_on_work_order IS NULL) AS unknown_minutes,
    CAST(coalesce(sum(sum_minutes_spent_on_work_order), 0) AS BIGINT) AS total_minutes,
    count(DISTINCT vehicle_id) AS vehicles
FROM work_orders GROUP BY 1
