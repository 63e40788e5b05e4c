-- Curated work orders with creation date and zero-minute flag, in DuckDB SQL.
SELECT *, CAST(work_order_created_at_local_time AS DATE) AS created_date,
    sum_minutes_spent_on_work_order = 0 AS is_zero
FROM work_orders
