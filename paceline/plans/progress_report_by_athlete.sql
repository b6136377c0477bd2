-- The report for every athlete: per-athlete running pace, cycling speed and cycling
-- power points, extents taken per athlete and chart.
SELECT * FROM (
    WITH acts AS (
        SELECT *, CASE WHEN json_type(athlete, '$.id') IN ('UBIGINT', 'BIGINT')
                       THEN CAST(athlete ->> '$.id' AS BIGINT) END AS athlete_id
        FROM activities
    ),
    days AS (
        SELECT athlete_id, CAST(timezone('UTC', start_date) AS DATE) AS start_date,
               sum(moving_time) AS moving_time, sum(distance) AS distance,
               round(round(avg(average_heartrate), 9)) AS average_heartrate
        FROM acts
        WHERE athlete_id IS NOT NULL AND type = 'Run'
          AND CAST(timezone('UTC', start_date) AS DATE) BETWEEN DATE '2022-07-01' AND CAST(timezone('UTC', now()) AS DATE)
        GROUP BY 1, 2
    ),
    series AS (
        SELECT athlete_id, start_date, (moving_time / 60) / nullif(distance / 1000, 0) AS y,
               distance / 1000 AS size_value, average_heartrate AS hue_value,
               floor(CAST(round((moving_time / 60) / nullif(distance / 1000, 0) * 60000000) AS BIGINT) / 1000000) AS secs,
               min(distance / 1000) OVER w AS s_lo, max(distance / 1000) OVER w AS s_hi,
               min(average_heartrate) OVER w AS h_lo, max(average_heartrate) OVER w AS h_hi
        FROM days
        WINDOW w AS (PARTITION BY athlete_id)
    )
    SELECT athlete_id, 'run' AS chart, start_date, y,
           lpad(CAST(CAST(floor(secs / 60) % 60 AS BIGINT) AS VARCHAR), 2, '0') || ':' ||
           lpad(CAST(CAST(secs % 60 AS BIGINT) AS VARCHAR), 2, '0') AS y_label,
           size_value, hue_value,
           50 + (CASE WHEN s_hi = s_lo THEN 0 ELSE (size_value - s_lo) / (s_hi - s_lo) END) * 1450 AS marker_size,
           CASE WHEN h_hi = h_lo THEN 0 ELSE (hue_value - h_lo) / (h_hi - h_lo) END AS hue_fraction
    FROM series
    WHERE y IS NOT NULL AND size_value IS NOT NULL AND hue_value IS NOT NULL
)
UNION ALL
SELECT * FROM (
    WITH acts AS (
        SELECT *, CASE WHEN json_type(athlete, '$.id') IN ('UBIGINT', 'BIGINT')
                       THEN CAST(athlete ->> '$.id' AS BIGINT) END AS athlete_id
        FROM activities
    ),
    days AS (
        SELECT athlete_id, CAST(timezone('UTC', start_date) AS DATE) AS start_date,
               sum(moving_time) AS moving_time, sum(distance) AS distance,
               sum(total_elevation_gain) AS total_elevation_gain
        FROM acts
        WHERE athlete_id IS NOT NULL AND type IN ('Ride', 'VirtualRide')
          AND CAST(timezone('UTC', start_date) AS DATE) BETWEEN DATE '2022-03-01' AND CAST(timezone('UTC', now()) AS DATE)
        GROUP BY 1, 2
    ),
    series AS (
        SELECT athlete_id, start_date, (distance / 1000) / nullif(moving_time / 3600, 0) AS y,
               distance / 1000 AS size_value, total_elevation_gain AS hue_value,
               min(distance / 1000) OVER w AS s_lo, max(distance / 1000) OVER w AS s_hi,
               min(total_elevation_gain) OVER w AS h_lo, max(total_elevation_gain) OVER w AS h_hi
        FROM days
        WINDOW w AS (PARTITION BY athlete_id)
    )
    SELECT athlete_id, 'ride_speed' AS chart, start_date, y, CAST(NULL AS VARCHAR) AS y_label, size_value, hue_value,
           50 + (CASE WHEN s_hi = s_lo THEN 0 ELSE (size_value - s_lo) / (s_hi - s_lo) END) * 1150 AS marker_size,
           CASE WHEN h_hi = h_lo THEN 0 ELSE (hue_value - h_lo) / (h_hi - h_lo) END AS hue_fraction
    FROM series
    WHERE y IS NOT NULL AND size_value IS NOT NULL AND hue_value IS NOT NULL
)
UNION ALL
SELECT * FROM (
    WITH acts AS (
        SELECT *, CASE WHEN json_type(athlete, '$.id') IN ('UBIGINT', 'BIGINT')
                       THEN CAST(athlete ->> '$.id' AS BIGINT) END AS athlete_id
        FROM activities
    ),
    days AS (
        SELECT athlete_id, CAST(timezone('UTC', start_date) AS DATE) AS start_date,
               sum(distance) AS distance, sum(total_elevation_gain) AS total_elevation_gain,
               round(round(avg(average_watts), 9)) AS average_watts
        FROM acts
        WHERE athlete_id IS NOT NULL AND type IN ('Ride', 'VirtualRide')
          AND CAST(timezone('UTC', start_date) AS DATE) BETWEEN DATE '2022-03-01' AND CAST(timezone('UTC', now()) AS DATE)
        GROUP BY 1, 2
    ),
    series AS (
        SELECT athlete_id, start_date, average_watts AS y,
               distance / 1000 AS size_value, total_elevation_gain AS hue_value,
               min(distance / 1000) OVER w AS s_lo, max(distance / 1000) OVER w AS s_hi,
               min(total_elevation_gain) OVER w AS h_lo, max(total_elevation_gain) OVER w AS h_hi
        FROM days
        WINDOW w AS (PARTITION BY athlete_id)
    )
    SELECT athlete_id, 'ride_power' AS chart, start_date, y, CAST(NULL AS VARCHAR) AS y_label, size_value, hue_value,
           50 + (CASE WHEN s_hi = s_lo THEN 0 ELSE (size_value - s_lo) / (s_hi - s_lo) END) * 1150 AS marker_size,
           CASE WHEN h_hi = h_lo THEN 0 ELSE (hue_value - h_lo) / (h_hi - h_lo) END AS hue_fraction
    FROM series
    WHERE y IS NOT NULL AND size_value IS NOT NULL AND hue_value IS NOT NULL
)
