-- Every summary listed on the used pages of complete extracts (pages 1..k, k the first
-- landed page that is not a full 200-element array, earlier pages all landed, page k an
-- array), with the landed detail body of the same extract and id (NULL if none).
WITH pages AS (
    SELECT DISTINCT extract_id, page, body,
           CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN json_array_length(body) END AS n
    FROM list_pages
),
runs AS (SELECT DISTINCT extract_id FROM extract_runs),
stops AS (
    SELECT extract_id, min(page) FILTER (WHERE n IS NULL OR n <> 200) AS k FROM pages GROUP BY 1
),
complete AS (
    SELECT s.extract_id, s.k
    FROM stops s JOIN runs r ON s.extract_id = r.extract_id
    WHERE s.k >= 1
      AND (SELECT count(*) FROM pages p WHERE p.extract_id = s.extract_id AND p.page >= 1 AND p.page < s.k) = s.k - 1
      AND (SELECT max(n) FROM pages p WHERE p.extract_id = s.extract_id AND p.page = s.k) IS NOT NULL
),
listed AS (
    SELECT p.extract_id, p.page, CAST(e.key AS INTEGER) + 1 AS pos,
           CASE WHEN json_type(e.value, '$.id') IN ('UBIGINT', 'BIGINT') THEN CAST(e.value ->> '$.id' AS BIGINT) END AS id
    FROM pages p
    JOIN complete c ON p.extract_id = c.extract_id AND p.page BETWEEN 1 AND c.k
    CROSS JOIN json_each(p.body) e
),
details AS (SELECT DISTINCT extract_id, id, body FROM activity_details)
SELECT l.extract_id, l.page, l.pos, l.id, d.body
FROM listed l LEFT JOIN details d ON d.extract_id = l.extract_id AND d.id = l.id
