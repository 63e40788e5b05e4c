-- Distance and charge of each distinct ride up to 100 miles, paired with its vehicle types, in DuckDB SQL.
WITH points AS (
    SELECT v.vehicle_type, r.*
    FROM (SELECT DISTINCT * FROM rides WHERE ride_distance_in_miles <= 100) r
    LEFT JOIN (SELECT DISTINCT vehicle_id, vehicle_type FROM vehicles) v USING (vehicle_id)
)
SELECT vehicle_type, ride_id, ride_distance_in_miles, ride_charge_in_dollars FROM points
