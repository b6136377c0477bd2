-- The scheduled report: running pace points (runs from 2022-07-01), cycling speed and
-- cycling power points (rides from 2022-03-01), each chart with its own extents and its
-- own complete days, to today's UTC date.
SELECT * FROM (
    WITH days AS (
        SELECT CAST(timezone('UTC', start_date) AS DATE) AS start_date,
               sum(moving_time) AS moving_time, sum(distance) AS distance,
               round(round(avg(average_heartrate), 9)) AS average_heartrate
        FROM activities
        WHERE type = 'Run'
          AND CAST(timezone('UTC', start_date) AS DATE) BETWEEN DATE '2022-07-01' AND CAST(timezone('UTC', now()) AS DATE)
        GROUP BY 1
    ),
    series AS (
        SELECT start_date, (moving_time / 60) / nullif(distance / 1000, 0) AS y,
               distance / 1000 AS size_value, average_heartrate AS hue_value
        FROM days
    ),
    extents AS (
        SELECT min(size_value) AS s_lo, max(size_value) AS s_hi, min(hue_value) AS h_lo, max(hue_value) AS h_hi FROM series
    ),
    labelled AS (
        SELECT *, floor(CAST(round(y * 60000000) AS BIGINT) / 1000000) AS secs FROM series
    )
    SELECT 'run' AS chart, start_date, y,
           lpad(CAST(CAST(floor(secs / 60) % 60 AS BIGINT) AS VARCHAR), 2, '0') || ':' ||
           lpad(CAST(CAST(secs % 60 AS BIGINT) AS VARCHAR), 2, '0') AS y_label,
           size_value, hue_value,
           50 + (CASE WHEN s_hi = s_lo THEN 0 ELSE (size_value - s_lo) / (s_hi - s_lo) END) * 1450 AS marker_size,
           CASE WHEN h_hi = h_lo THEN 0 ELSE (hue_value - h_lo) / (h_hi - h_lo) END AS hue_fraction
    FROM labelled, extents
    WHERE y IS NOT NULL AND size_value IS NOT NULL AND hue_value IS NOT NULL
)
UNION ALL
SELECT * FROM (
    WITH days AS (
        SELECT CAST(timezone('UTC', start_date) AS DATE) AS start_date,
               sum(moving_time) AS moving_time, sum(distance) AS distance,
               sum(total_elevation_gain) AS total_elevation_gain
        FROM activities
        WHERE type IN ('Ride', 'VirtualRide')
          AND CAST(timezone('UTC', start_date) AS DATE) BETWEEN DATE '2022-03-01' AND CAST(timezone('UTC', now()) AS DATE)
        GROUP BY 1
    ),
    series AS (
        SELECT start_date, (distance / 1000) / nullif(moving_time / 3600, 0) AS y,
               distance / 1000 AS size_value, total_elevation_gain AS hue_value
        FROM days
    ),
    extents AS (
        SELECT min(size_value) AS s_lo, max(size_value) AS s_hi, min(hue_value) AS h_lo, max(hue_value) AS h_hi FROM series
    )
    SELECT 'ride_speed' AS chart, start_date, y, CAST(NULL AS VARCHAR) AS y_label, size_value, hue_value,
           50 + (CASE WHEN s_hi = s_lo THEN 0 ELSE (size_value - s_lo) / (s_hi - s_lo) END) * 1150 AS marker_size,
           CASE WHEN h_hi = h_lo THEN 0 ELSE (hue_value - h_lo) / (h_hi - h_lo) END AS hue_fraction
    FROM series, extents
    WHERE y IS NOT NULL AND size_value IS NOT NULL AND hue_value IS NOT NULL
)
UNION ALL
SELECT * FROM (
    WITH days AS (
        SELECT CAST(timezone('UTC', start_date) AS DATE) AS start_date,
               sum(distance) AS distance, sum(total_elevation_gain) AS total_elevation_gain,
               round(round(avg(average_watts), 9)) AS average_watts
        FROM activities
        WHERE type IN ('Ride', 'VirtualRide')
          AND CAST(timezone('UTC', start_date) AS DATE) BETWEEN DATE '2022-03-01' AND CAST(timezone('UTC', now()) AS DATE)
        GROUP BY 1
    ),
    series AS (
        SELECT start_date, average_watts AS y, distance / 1000 AS size_value, total_elevation_gain AS hue_value
        FROM days
    ),
    extents AS (
        SELECT min(size_value) AS s_lo, max(size_value) AS s_hi, min(hue_value) AS h_lo, max(hue_value) AS h_hi FROM series
    )
    SELECT 'ride_power' AS chart, start_date, y, CAST(NULL AS VARCHAR) AS y_label, size_value, hue_value,
           50 + (CASE WHEN s_hi = s_lo THEN 0 ELSE (size_value - s_lo) / (s_hi - s_lo) END) * 1150 AS marker_size,
           CASE WHEN h_hi = h_lo THEN 0 ELSE (hue_value - h_lo) / (h_hi - h_lo) END AS hue_fraction
    FROM series, extents
    WHERE y IS NOT NULL AND size_value IS NOT NULL AND hue_value IS NOT NULL
)
