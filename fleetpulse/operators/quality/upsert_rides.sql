-- Curated rides after merging every batch by ride_id: the same rows as a one-off ingest, in DuckDB SQL.
SELECT DISTINCT *, CAST(ride_started_at_local_time AS DATE) AS start_date
FROM rides
WHERE coalesce(isfinite(ride_start_latitude) AND isfinite(ride_start_longitude)
               AND abs(ride_start_latitude) <= 90 AND abs(ride_start_longitude) <= 180, false)
