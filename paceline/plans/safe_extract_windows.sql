WITH starts AS (
    SELECT DISTINCT TRY_CAST(json_extract(athlete, '$.id') AS BIGINT) AS athlete_id, id, epoch_us(start_date) AS started
    FROM activities
    WHERE json_type(athlete, '$.id') IN ('BIGINT', 'UBIGINT')
), spans AS (
    -- 98 activities cost 100 requests; 99 in a row are too many.
    SELECT athlete_id, floor(lead(started, 98) OVER (PARTITION BY athlete_id ORDER BY started) / 1e6) - ceil(started / 1e6) + 1 AS width
    FROM starts
)
SELECT athlete_id, count(*) AS activities, min(width)::BIGINT AS window_s, coalesce(min(width) >= 259200, true) AS example_safe
FROM spans
GROUP BY athlete_id
