-- Per rider account: rides, spend, first and last ride, stated versus observed days to first ride, in DuckDB SQL.
WITH r AS (
    SELECT customer_id, count(*) AS rides, sum(TRY_CAST(round_even(ride_charge_in_dollars * 1e6, 0) AS BIGINT)) AS revenue_micro,
        min(ride_started_at_local_time) AS first_ride_at, max(ride_started_at_local_time) AS last_ride_at
    FROM (SELECT DISTINCT * FROM rides) WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT c.customer_id, coalesce(r.rides, 0) AS rides, CAST(coalesce(r.revenue_micro, 0) AS DOUBLE) / 1e6 AS revenue,
    r.first_ride_at, r.last_ride_at,
    CAST(date_diff('day', CAST(c.customer_signed_up_at_local_time AS DATE), CAST(r.first_ride_at AS DATE)) AS INTEGER) AS observed_days,
    c.num_days_between_signup_and_first_ride AS stated_days,
    CAST(date_diff('day', CAST(c.customer_signed_up_at_local_time AS DATE), CAST(r.first_ride_at AS DATE)) AS INTEGER)
        = c.num_days_between_signup_and_first_ride AS agrees
FROM customers c LEFT JOIN r USING (customer_id)
