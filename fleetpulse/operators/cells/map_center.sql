-- Mean start position of all distinct rides; one NULL or NaN coordinate makes that mean NULL. DuckDB SQL.
SELECT
    CASE WHEN count(*) FILTER (WHERE ride_start_latitude IS NULL OR isnan(ride_start_latitude)) = 0 THEN avg(ride_start_latitude) END AS lat,
    CASE WHEN count(*) FILTER (WHERE ride_start_longitude IS NULL OR isnan(ride_start_longitude)) = 0 THEN avg(ride_start_longitude) END AS lon
FROM (SELECT DISTINCT * FROM rides)
