-- Vehicle dimension: one row per vehicle id with its agreed standard type, in DuckDB SQL.
WITH std AS (
    SELECT vehicle_id, firmware_version,
        CASE WHEN lower(regexp_replace(regexp_replace(vehicle_type, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))
                  IN ('standup scooter', 'sitdown scooter')
             THEN lower(regexp_replace(regexp_replace(vehicle_type, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END AS t
    FROM vehicles
)
SELECT vehicle_id, CASE WHEN count(DISTINCT t) = 1 THEN max(t) END AS vehicle_type, max(firmware_version) AS firmware_version
FROM std GROUP BY vehicle_id
