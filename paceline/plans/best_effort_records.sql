WITH efforts AS (
    SELECT
        TRY_CAST(json_extract(athlete, '$.id') AS BIGINT) AS athlete_id, start_date, id,
        unnest(CASE WHEN json_valid(best_efforts) AND json_type(best_efforts) = 'ARRAY' THEN json_extract(best_efforts, '$[*]') END) AS e
    FROM activities
    WHERE json_type(athlete, '$.id') IN ('BIGINT', 'UBIGINT')
), counted AS (
    SELECT athlete_id, e ->> '$.name' AS effort, start_date AS achieved_at, id AS activity_id, (e ->> '$.elapsed_time')::BIGINT AS elapsed_time
    FROM efforts
    WHERE json_type(e, '$.name') = 'VARCHAR' AND json_type(e, '$.elapsed_time') = 'UBIGINT' AND (e ->> '$.elapsed_time')::BIGINT > 0
), firsts AS (
    SELECT *
    FROM counted
    QUALIFY row_number() OVER (PARTITION BY athlete_id, effort, achieved_at ORDER BY elapsed_time, activity_id) = 1
), records AS (
    SELECT *
    FROM firsts
    QUALIFY elapsed_time < coalesce(min(elapsed_time) OVER (PARTITION BY athlete_id, effort ORDER BY achieved_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), elapsed_time + 1)
)
SELECT
    *, lag(elapsed_time) OVER w - elapsed_time AS improvement_s, lead(elapsed_time) OVER w IS NULL AS is_current
FROM records
WINDOW w AS (PARTITION BY athlete_id, effort ORDER BY achieved_at)
