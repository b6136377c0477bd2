-- Legend ranges of every athlete's three charts: distance extents, heart-rate (run) or
-- elevation (rides) extents over the athlete's series days, and the number of plotted
-- days (pace or speed or power, distance and hue all present).
WITH acts AS (
    SELECT *, CASE WHEN json_type(athlete, '$.id') IN ('UBIGINT', 'BIGINT')
                   THEN CAST(athlete ->> '$.id' AS BIGINT) END AS athlete_id,
           CAST(timezone('UTC', start_date) AS DATE) AS day
    FROM activities
),
athletes AS (SELECT DISTINCT athlete_id FROM acts WHERE athlete_id IS NOT NULL),
runs AS (
    SELECT athlete_id, sum(distance) / 1000 AS km, (sum(moving_time) / 60) / nullif(sum(distance) / 1000, 0) AS y,
           round(round(avg(average_heartrate), 9)) AS hue
    FROM acts
    WHERE athlete_id IS NOT NULL AND type = 'Run'
      AND day BETWEEN DATE '2022-07-01' AND CAST(timezone('UTC', now()) AS DATE)
    GROUP BY athlete_id, day
),
rides AS (
    SELECT athlete_id, sum(distance) / 1000 AS km, (sum(distance) / 1000) / nullif(sum(moving_time) / 3600, 0) AS speed,
           round(round(avg(average_watts), 9)) AS power, sum(total_elevation_gain) AS hue
    FROM acts
    WHERE athlete_id IS NOT NULL AND type IN ('Ride', 'VirtualRide')
      AND day BETWEEN DATE '2022-03-01' AND CAST(timezone('UTC', now()) AS DATE)
    GROUP BY athlete_id, day
),
measured AS (
    SELECT athlete_id, 'run' AS chart, min(km) AS size_min, max(km) AS size_max, min(hue) AS hue_min, max(hue) AS hue_max,
           count(*) FILTER (WHERE y IS NOT NULL AND km IS NOT NULL AND hue IS NOT NULL) AS points
    FROM runs GROUP BY 1
    UNION ALL
    SELECT athlete_id, 'ride_speed', min(km), max(km), min(hue), max(hue),
           count(*) FILTER (WHERE speed IS NOT NULL AND km IS NOT NULL AND hue IS NOT NULL)
    FROM rides GROUP BY 1
    UNION ALL
    SELECT athlete_id, 'ride_power', min(km), max(km), min(hue), max(hue),
           count(*) FILTER (WHERE power IS NOT NULL AND km IS NOT NULL AND hue IS NOT NULL)
    FROM rides GROUP BY 1
)
SELECT a.athlete_id, c.chart, m.size_min, m.size_max, m.hue_min, m.hue_max, CAST(coalesce(m.points, 0) AS BIGINT) AS points
FROM athletes a
CROSS JOIN (VALUES ('run'), ('ride_speed'), ('ride_power')) c(chart)
LEFT JOIN measured m ON m.athlete_id = a.athlete_id AND m.chart = c.chart
