-- Numbered catalogue of the distinct start cells of all rides, in DuckDB SQL.
WITH cells AS (
    SELECT DISTINCT
        CASE WHEN isfinite(ride_start_latitude) THEN TRY_CAST(round_even(ride_start_latitude / 0.002::DOUBLE, 0) AS BIGINT) END AS lat_idx,
        CASE WHEN isfinite(ride_start_longitude) THEN TRY_CAST(round_even(ride_start_longitude / 0.002::DOUBLE, 0) AS BIGINT) END AS lon_idx
    FROM rides
)
SELECT lat_idx, lon_idx, lat_idx * 0.002::DOUBLE AS lat, lon_idx * 0.002::DOUBLE AS lon,
    row_number() OVER (ORDER BY lon_idx ASC NULLS LAST, lat_idx ASC NULLS LAST) AS cell_id
FROM cells
