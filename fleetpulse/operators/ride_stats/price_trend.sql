-- Fitted charge-on-distance line with a 95% band for the mean at 80 distances per vehicle type, in DuckDB SQL.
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
),
steps AS (
    SELECT line.*, CAST(i AS INTEGER) AS i, x_min + i * (x_max - x_min) / 79.0::DOUBLE AS x,
        n - 2 AS df
    FROM line, (SELECT unnest(range(0, 80)) AS i) s
    WHERE slope IS NOT NULL
),
evaluated AS (
    SELECT vehicle_type, i, x, intercept + slope * x AS fit,
        CASE WHEN n > 2 THEN residual_se * sqrt(1.0::DOUBLE / n + (x - mean_x) ^ 2 / sxx) END AS se,
        CASE WHEN df < 1 THEN NULL
             WHEN df <= 30 THEN CAST([12.706204736174698, 4.302652729749464, 3.182446305284263, 2.776445105197793, 2.570581835636314, 2.446911851144969, 2.364624251592785, 2.306004135204166, 2.262157162798205, 2.228138851986274, 2.200985160082949, 2.178812829667228, 2.160368656461013, 2.144786687917804, 2.131449545559774, 2.119905299221255, 2.109815577833317, 2.100922040241034, 2.093024054408309, 2.085963447265863, 2.079613844727681, 2.073873067904015, 2.068657610419041, 2.063898561628021, 2.059538552753294, 2.055529438642871, 2.051830516480284, 2.048407141795244, 2.045229642132703, 2.042272456301238] AS DOUBLE[])[df]
             ELSE (1.959963984540054::DOUBLE) + ((1.959963984540054::DOUBLE) ^ 3 + (1.959963984540054::DOUBLE)) / 4 / df
                  + (5 * (1.959963984540054::DOUBLE) ^ 5 + 16 * (1.959963984540054::DOUBLE) ^ 3 + 3 * (1.959963984540054::DOUBLE)) / 96 / df ^ 2
                  + (3 * (1.959963984540054::DOUBLE) ^ 7 + 19 * (1.959963984540054::DOUBLE) ^ 5 + 17 * (1.959963984540054::DOUBLE) ^ 3 - 15 * (1.959963984540054::DOUBLE)) / 384 / df ^ 3
                  + (79 * (1.959963984540054::DOUBLE) ^ 9 + 776 * (1.959963984540054::DOUBLE) ^ 7 + 1482 * (1.959963984540054::DOUBLE) ^ 5 - 1920 * (1.959963984540054::DOUBLE) ^ 3 - 945 * (1.959963984540054::DOUBLE)) / 92160 / df ^ 4
        END AS t
    FROM steps
)
SELECT vehicle_type, i, x, fit, se, fit - t * se AS lower, fit + t * se AS upper FROM evaluated
