-- Cycling power chart points: days with rides (Ride, VirtualRide) from 2022-03-01 to
-- today, rounded mean power against date, marker size scaled into 50..1200 by
-- distance and colour into 0..1 by elevation gain, extents over the whole series.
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
