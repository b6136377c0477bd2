-- Activity ids stored more than once: rows per id, distinct versions comparing all
-- columns (NULLs equal), and the athlete id when every row agrees on it.
WITH acts AS (
    SELECT *, CASE WHEN json_type(athlete, '$.id') IN ('UBIGINT', 'BIGINT')
                   THEN CAST(athlete ->> '$.id' AS BIGINT) END AS aid
    FROM activities
),
repeated AS (
    SELECT id FROM activities GROUP BY id HAVING count(*) > 1
),
versions AS (
    SELECT id, count(*) AS versions
    FROM (SELECT DISTINCT * FROM activities WHERE id IN (SELECT id FROM repeated))
    GROUP BY id
)
SELECT a.id,
       CASE WHEN count(DISTINCT a.aid) = 1 AND count(a.aid) = count(*) THEN min(a.aid) END AS athlete_id,
       count(*) AS rows,
       v.versions
FROM acts a
JOIN repeated r ON a.id = r.id
JOIN versions v ON a.id = v.id
GROUP BY a.id, v.versions
