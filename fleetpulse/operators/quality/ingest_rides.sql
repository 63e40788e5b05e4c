-- Curated rides: distinct rows with a usable start position, plus the start date, in DuckDB SQL.
SELECT DISTINCT *, CAST(ride_started_at_local_time AS DATE) AS start_date
FROM rides
WHERE coalesce(isfinite(ride_start_latitude) AND isfinite(ride_start_longitude)
               AND abs(ride_start_latitude) <= 90 AND abs(ride_start_longitude) <= 180, false)
