-- Least-squares fit of charge on distance per vehicle type, in DuckDB SQL.
WITH points AS (
    SELECT v.vehicle_type, r.*
    FROM (SELECT DISTINCT * FROM rides WHERE ride_distance_in_miles <= 100) r
    LEFT JOIN (SELECT DISTINCT vehicle_id, vehicle_type FROM vehicles) v USING (vehicle_id)
),
fit AS (
    SELECT vehicle_type, CAST(regr_count(y, x) AS BIGINT) AS n, min(x) AS x_min, max(x) AS x_max,
        regr_avgx(y, x) AS mean_x, regr_avgy(y, x) AS mean_y,
        regr_sxx(y, x) AS sxx, regr_sxy(y, x) AS sxy, regr_syy(y, x) AS syy
    FROM (SELECT vehicle_type, ride_distance_in_miles AS x, ride_charge_in_dollars AS y FROM points
          WHERE ride_charge_in_dollars IS NOT NULL)
    GROUP BY vehicle_type
),
line AS (
    SELECT vehicle_type, n, x_min, x_max, mean_x, sxx,
        CASE WHEN sxx > 0 THEN sxy / sxx END AS slope,
        mean_y - CASE WHEN sxx > 0 THEN sxy / sxx END * mean_x AS intercept,
        CASE WHEN sxx > 0 AND n > 2 THEN sqrt(greatest(syy - sxy * sxy / sxx, 0) / (n - 2)) END AS residual_se
    FROM fit
)
SELECT * FROM line
