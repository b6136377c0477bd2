WITH recordings AS (
    SELECT DISTINCT TRY_CAST(json_extract(athlete, '$.id') AS BIGINT) AS athlete_id, id, epoch_us(start_date) AS at, elapsed_time
    FROM activities
    WHERE json_type(athlete, '$.id') IN ('BIGINT', 'UBIGINT') AND elapsed_time > 0
)
SELECT
    a.athlete_id, a.id AS id_a, b.id AS id_b,
    max(least(a.at + a.elapsed_time * 1000000, b.at + b.elapsed_time * 1000000) - greatest(a.at, b.at)) / 1e6 AS overlap_s
FROM recordings a
JOIN recordings b ON a.athlete_id = b.athlete_id AND a.id < b.id
    AND a.at < b.at + b.elapsed_time * 1000000 AND b.at < a.at + a.elapsed_time * 1000000
GROUP BY ALL
