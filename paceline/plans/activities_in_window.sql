-- Stored activities of each extract run's athlete strictly inside the run's lookback
-- window: before = now_s - offset_s, after = before - window_s (epoch seconds).
WITH runs AS (
    SELECT DISTINCT extract_id, athlete_id, now_s - offset_s AS before_s, now_s - offset_s - window_s AS after_s
    FROM extract_runs
)
SELECT r.extract_id, a.id, a.start_date, a.type
FROM runs r
JOIN activities a
  ON json_type(a.athlete, '$.id') IN ('UBIGINT', 'BIGINT')
 AND CAST(a.athlete ->> '$.id' AS BIGINT) = r.athlete_id
 AND epoch_us(a.start_date) > r.after_s * 1000000
 AND epoch_us(a.start_date) < r.before_s * 1000000
