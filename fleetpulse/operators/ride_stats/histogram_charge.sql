-- Ride counts by charge in dollars in unit bins per vehicle type, empty bins filled with 0, in DuckDB SQL.
WITH points AS (
    SELECT v.vehicle_type, r.*
    FROM (SELECT DISTINCT * FROM rides WHERE ride_distance_in_miles <= 100) r
    LEFT JOIN (SELECT DISTINCT vehicle_id, vehicle_type FROM vehicles) v USING (vehicle_id)
),
vals AS (SELECT vehicle_type, CAST(ride_charge_in_dollars AS DOUBLE) AS u FROM points WHERE (ride_charge_in_dollars) IS NOT NULL),
binned AS (
    SELECT vehicle_type, CAST(greatest(ceil(u - 0.5), floor((SELECT min(u) FROM vals) - 0.5) + 1) AS BIGINT) AS bin FROM vals
),
counts AS (SELECT vehicle_type, bin, count(*) AS n FROM binned GROUP BY ALL),
grid AS (
    SELECT g.vehicle_type, CAST(b.bin AS BIGINT) AS bin
    FROM (SELECT DISTINCT vehicle_type FROM counts) g,
         (SELECT unnest(range((SELECT min(bin) FROM counts), (SELECT max(bin) FROM counts) + 1)) AS bin) b
)
SELECT grid.vehicle_type, grid.bin, coalesce(counts.n, 0) AS n
FROM grid LEFT JOIN counts ON grid.vehicle_type IS NOT DISTINCT FROM counts.vehicle_type AND grid.bin = counts.bin
