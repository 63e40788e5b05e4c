-- Error of the weekday forecast and of a naive one on each of the last 28 dates (cell size 2 millidegrees), in DuckDB SQL.
WITH days AS (
    SELECT
        CASE WHEN isfinite(ride_start_latitude) THEN TRY_CAST(round_even(ride_start_latitude / 0.002::DOUBLE, 0) AS BIGINT) END AS lat_idx,
        CASE WHEN isfinite(ride_start_longitude) THEN TRY_CAST(round_even(ride_start_longitude / 0.002::DOUBLE, 0) AS BIGINT) END AS lon_idx,
        CAST(ride_started_at_local_time AS DATE) AS date, count(*) AS rides,
        coalesce(CAST(sum(TRY_CAST(round_even(ride_charge_in_dollars * 1e6, 0) AS BIGINT)) AS DOUBLE) / 1e6, 0) AS revenue
    FROM (SELECT DISTINCT * FROM rides WHERE ride_distance_in_miles <= 100) GROUP BY ALL
),
cells AS (SELECT row_number() OVER () AS cell, lat_idx, lon_idx, min(date) AS first FROM days GROUP BY lat_idx, lon_idx),
counted AS (
    SELECT cell, first, date, rides, revenue FROM days JOIN cells
    ON days.lat_idx IS NOT DISTINCT FROM cells.lat_idx AND days.lon_idx IS NOT DISTINCT FROM cells.lon_idx
),
dates AS (
    SELECT CAST(unnest(generate_series(last - 27, last, INTERVAL 1 DAY)) AS DATE) AS date
    FROM (SELECT max(date) AS last FROM days) WHERE last IS NOT NULL
),
errors AS (
    SELECT d.date, c.cell,
        coalesce(sum(h.rides) FILTER (h.date = d.date), 0) AS rides,
        coalesce(sum(h.revenue) FILTER (h.date = d.date), 0) AS revenue,
        coalesce(sum(h.rides) FILTER (h.date = d.date - 1), 0) AS naive,
        -- Weeks of history that count, or, for cells younger than a week, days.
        CASE WHEN d.date - c.first >= 7 THEN least(4, (d.date - c.first) // 7) ELSE nullif(greatest(d.date - c.first, 0), 0) END AS parts,
        coalesce(sum(h.rides) FILTER (h.date < d.date AND (d.date - c.first < 7 OR (d.date - h.date) IN (7, 14, 21, 28))), 0) AS rides_before,
        coalesce(sum(h.revenue) FILTER (h.date < d.date AND (d.date - c.first < 7 OR (d.date - h.date) IN (7, 14, 21, 28))), 0) AS revenue_before
    FROM dates d CROSS JOIN cells c LEFT JOIN counted h ON h.cell = c.cell AND h.date BETWEEN d.date - 28 AND d.date
    GROUP BY d.date, c.cell, c.first
),
forecasts AS (
    SELECT *, coalesce(rides_before / parts, 0) AS rides_forecast, coalesce(revenue_before / parts, 0) AS revenue_forecast FROM errors
)
SELECT date, CAST(sum(rides) AS BIGINT) AS actual_rides, sum(rides_forecast) AS forecast_rides,
    sum(abs(rides_forecast - rides)) AS abs_error, sum(abs(rides_forecast - rides)) / nullif(sum(rides), 0) AS wape,
    CAST(sum(abs(naive - rides)) AS DOUBLE) AS naive_abs_error, sum(revenue) AS actual_revenue,
    sum(revenue_forecast) AS forecast_revenue, sum(abs(revenue_forecast - revenue)) AS revenue_abs_error
FROM forecasts GROUP BY date
