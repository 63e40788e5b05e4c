-- Work orders with minutes above q3 + 3 (q3 - q1) among orders with minutes > 0, in DuckDB SQL.
WITH pop AS (SELECT * FROM work_orders WHERE sum_minutes_spent_on_work_order > 0),
q AS (
    SELECT quantile_cont(sum_minutes_spent_on_work_order, 0.25) AS q1,
        quantile_cont(sum_minutes_spent_on_work_order, 0.75) AS q3
    FROM pop
)
SELECT work_order_id, vehicle_id, sum_minutes_spent_on_work_order AS minutes, CAST(q3 + 3 * (q3 - q1) AS DOUBLE) AS threshold
FROM pop, q WHERE sum_minutes_spent_on_work_order > q3 + 3 * (q3 - q1)
