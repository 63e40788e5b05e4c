-- Share of each week's new riders who ride in every later week, in DuckDB SQL.
WITH r AS (
    SELECT customer_id, CAST(date_trunc('week', ride_started_at_local_time) AS DATE) AS week,
        TRY_CAST(round_even(ride_charge_in_dollars * 1e6, 0) AS BIGINT) AS micro
    FROM (SELECT DISTINCT * FROM rides WHERE customer_id IS NOT NULL)
),
c AS (SELECT customer_id, min(week) AS cohort_week FROM r GROUP BY customer_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_riders FROM c GROUP BY cohort_week)
SELECT cohort_week, CAST(date_diff('day', cohort_week, week) // 7 AS INTEGER) AS week_no, any_value(cohort_riders) AS cohort_riders,
    count(DISTINCT customer_id) AS active_riders, count(DISTINCT customer_id) / any_value(cohort_riders) AS retention,
    count(*) AS rides, CAST(coalesce(sum(micro), 0) AS DOUBLE) / 1e6 AS revenue
FROM r JOIN c USING (customer_id) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week
