-- What the snapshot job refuses: extracts whose listing is incomplete or stops at an
-- error page, and, for complete extracts, each distinct listed id whose detail is
-- missing or is not a JSON object with a non-null id.
WITH pages AS (
    SELECT DISTINCT extract_id, page, body,
           CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN json_array_length(body) END AS n
    FROM list_pages
),
runs AS (SELECT DISTINCT extract_id FROM extract_runs),
stops AS (
    SELECT extract_id, min(page) FILTER (WHERE n IS NULL OR n <> 200) AS k FROM pages GROUP BY 1
),
judged AS (
    SELECT r.extract_id, s.k,
           (SELECT count(*) FROM pages p WHERE p.extract_id = r.extract_id AND p.page >= 1 AND p.page < s.k) AS prefix,
           (SELECT max(CASE WHEN p.n IS NULL THEN 1 ELSE 0 END) FROM pages p WHERE p.extract_id = r.extract_id AND p.page = s.k) AS k_not_array
    FROM runs r LEFT JOIN stops s ON r.extract_id = s.extract_id
),
verdicts AS (
    SELECT extract_id, k, CASE WHEN k IS NULL OR k < 1 OR prefix <> k - 1 THEN 'incomplete'
                               WHEN k_not_array = 1 THEN 'error_page' ELSE 'complete' END AS status
    FROM judged
),
listed AS (
    SELECT DISTINCT p.extract_id,
           CASE WHEN json_type(e.value, '$.id') IN ('UBIGINT', 'BIGINT') THEN CAST(e.value ->> '$.id' AS BIGINT) END AS id
    FROM pages p
    JOIN verdicts v ON p.extract_id = v.extract_id AND v.status = 'complete' AND p.page BETWEEN 1 AND v.k
    CROSS JOIN json_each(p.body) e
),
details AS (
    SELECT DISTINCT extract_id, id,
           json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.id') IS NOT NULL
           AND json_type(body, '$.id') <> 'NULL' AS usable
    FROM activity_details
)
SELECT extract_id, status AS reason, CAST(NULL AS BIGINT) AS id FROM verdicts WHERE status <> 'complete'
UNION ALL
SELECT l.extract_id, CASE WHEN d.extract_id IS NULL THEN 'missing_detail' ELSE 'bad_detail' END, l.id
FROM listed l LEFT JOIN details d ON d.extract_id = l.extract_id AND d.id = l.id
WHERE d.extract_id IS NULL OR NOT d.usable
