-- Rides of each rebalanced scooter within 24 hours after the move, in DuckDB SQL.
WITH mv AS (
    SELECT row_number() OVER () AS move_key, *
    FROM (SELECT DISTINCT * FROM technician_actions
          WHERE technician_action_type = 'Rebalance' AND technician_action_completed_at_local_time IS NOT NULL
            AND vehicle_id IS NOT NULL)
),
r AS (SELECT DISTINCT * FROM rides)
SELECT any_value(mv.technician_action_id) AS technician_action_id, any_value(mv.technician_id) AS technician_id,
    any_value(mv.vehicle_id) AS vehicle_id, any_value(mv.technician_action_completed_at_local_time) AS completed_at,
    count(r.ride_id) AS rides_24h,
    CAST(coalesce(sum(TRY_CAST(round_even(r.ride_charge_in_dollars * 1e6, 0) AS BIGINT)), 0) AS DOUBLE) / 1e6 AS revenue_24h,
    min(r.ride_started_at_local_time) AS first_ride_at
FROM mv LEFT JOIN r
  ON r.vehicle_id = mv.vehicle_id
 AND r.ride_started_at_local_time > mv.technician_action_completed_at_local_time
 AND r.ride_started_at_local_time <= mv.technician_action_completed_at_local_time + INTERVAL 24 HOUR
GROUP BY mv.move_key
