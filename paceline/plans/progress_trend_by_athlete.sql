-- Least-squares trend per athlete of daily run pace (runs from 2022-07-01), ride speed
-- and ride power (rides from 2022-03-01), x = days since 1970-01-01, over the days
-- that have a value; athletes with fewer than two such days get no row.
WITH acts AS (
    SELECT *, CASE WHEN json_type(athlete, '$.id') IN ('UBIGINT', 'BIGINT')
                   THEN CAST(athlete ->> '$.id' AS BIGINT) END AS athlete_id,
           CAST(timezone('UTC', start_date) AS DATE) AS day
    FROM activities
),
runs AS (
    SELECT athlete_id, day, (sum(moving_time) / 60) / nullif(sum(distance) / 1000, 0) AS y
    FROM acts
    WHERE athlete_id IS NOT NULL AND type = 'Run'
      AND day BETWEEN DATE '2022-07-01' AND CAST(timezone('UTC', now()) AS DATE)
    GROUP BY 1, 2
),
rides AS (
    SELECT athlete_id, day,
           (sum(distance) / 1000) / nullif(sum(moving_time) / 3600, 0) AS speed,
           round(round(avg(average_watts), 9)) AS power
    FROM acts
    WHERE athlete_id IS NOT NULL AND type IN ('Ride', 'VirtualRide')
      AND day BETWEEN DATE '2022-03-01' AND CAST(timezone('UTC', now()) AS DATE)
    GROUP BY 1, 2
),
points AS (
    SELECT athlete_id, 'run_pace' AS metric, day, y FROM runs WHERE y IS NOT NULL
    UNION ALL SELECT athlete_id, 'ride_speed', day, speed FROM rides WHERE speed IS NOT NULL
    UNION ALL SELECT athlete_id, 'ride_power', day, power FROM rides WHERE power IS NOT NULL
)
SELECT athlete_id, metric, count(*) AS days, avg(y) AS mean_y,
       30 * regr_slope(y, CAST(day - DATE '1970-01-01' AS DOUBLE)) AS slope_per_30_days
FROM points
GROUP BY 1, 2
HAVING count(*) >= 2
