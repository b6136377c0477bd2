-- Once both response streams are fully consumed, the streamed snapshot lines equal the
-- batch snapshot: listed summaries of complete extracts with a usable detail whose
-- start_date lies strictly inside the run's lookback window, each line exactly once.
WITH pages AS (
    SELECT DISTINCT extract_id, page, body,
           CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN json_array_length(body) END AS n
    FROM list_pages
),
runs AS (
    SELECT DISTINCT extract_id, now_s - offset_s AS before_s, now_s - offset_s - window_s AS after_s FROM extract_runs
),
stops AS (
    SELECT extract_id, min(page) FILTER (WHERE n IS NULL OR n <> 200) AS k FROM pages GROUP BY 1
),
complete AS (
    SELECT s.extract_id, s.k, r.after_s, r.before_s
    FROM stops s JOIN runs r ON s.extract_id = r.extract_id
    WHERE s.k >= 1
      AND (SELECT count(*) FROM pages p WHERE p.extract_id = s.extract_id AND p.page >= 1 AND p.page < s.k) = s.k - 1
      AND (SELECT max(n) FROM pages p WHERE p.extract_id = s.extract_id AND p.page = s.k) IS NOT NULL
),
listed AS (
    SELECT p.extract_id, p.page, CAST(e.key AS INTEGER) + 1 AS pos, c.after_s, c.before_s,
           CASE WHEN json_type(e.value, '$.id') IN ('UBIGINT', 'BIGINT') THEN CAST(e.value ->> '$.id' AS BIGINT) END AS id
    FROM pages p
    JOIN complete c ON p.extract_id = c.extract_id AND p.page BETWEEN 1 AND c.k
    CROSS JOIN json_each(p.body) e
),
docs AS (
    SELECT DISTINCT extract_id, id, body,
           epoch_us(TRY_CAST(json_extract_string(body, '$.start_date') AS TIMESTAMPTZ)) AS us
    FROM activity_details
    WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.id') IS NOT NULL
      AND json_type(body, '$.id') <> 'NULL'
)
SELECT l.extract_id, l.page, l.pos, l.id, d.body AS line
FROM listed l JOIN docs d ON d.extract_id = l.extract_id AND d.id = l.id
WHERE d.us > l.after_s * 1000000 AND d.us < l.before_s * 1000000
