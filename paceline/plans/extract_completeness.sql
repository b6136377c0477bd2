-- Per extract run: where its landed list pages stop (k, the first page that is not a
-- full 200-element array), whether pages 1..k-1 all landed and page k is an array,
-- and how many ids (and distinct ids) the used pages list.
WITH runs AS (SELECT DISTINCT extract_id, athlete_id FROM extract_runs),
pages AS (
    SELECT DISTINCT extract_id, page, body,
           CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN json_array_length(body) END AS n
    FROM list_pages
),
stops AS (
    SELECT extract_id, count(*) AS pages_landed,
           min(page) FILTER (WHERE n IS NULL OR n <> 200) AS k
    FROM pages GROUP BY 1
),
judged AS (
    SELECT r.extract_id, r.athlete_id, coalesce(s.pages_landed, 0) AS pages_landed, s.k,
           (SELECT count(*) FROM pages p WHERE p.extract_id = r.extract_id AND p.page >= 1 AND p.page < s.k) AS prefix,
           (SELECT max(n) FROM pages p WHERE p.extract_id = r.extract_id AND p.page = s.k) AS last_n,
           (SELECT max(CASE WHEN p.n IS NULL THEN 1 ELSE 0 END) FROM pages p WHERE p.extract_id = r.extract_id AND p.page = s.k) AS k_not_array
    FROM runs r LEFT JOIN stops s ON r.extract_id = s.extract_id
),
verdicts AS (
    SELECT *, CASE WHEN k IS NULL OR k < 1 OR prefix <> k - 1 THEN 'incomplete'
                   WHEN k_not_array = 1 THEN 'error_page' ELSE 'complete' END AS status
    FROM judged
),
listed AS (
    SELECT p.extract_id,
           count(*) AS listed,
           count(DISTINCT TRY_CAST(json_extract(e.value, '$.id') AS BIGINT)) AS distinct_listed
    FROM pages p
    JOIN verdicts v ON p.extract_id = v.extract_id AND v.status = 'complete' AND p.page BETWEEN 1 AND v.k
    CROSS JOIN json_each(p.body) e
    GROUP BY 1
)
SELECT v.extract_id, v.athlete_id, v.status, CAST(v.pages_landed AS INTEGER) AS pages_landed,
       CAST(CASE WHEN v.status = 'complete' THEN v.k END AS INTEGER) AS pages_used,
       CAST(CASE WHEN v.status = 'complete' THEN (v.k - 1) * 200 + v.last_n END AS BIGINT) AS listed,
       CAST(CASE WHEN v.status = 'complete' THEN coalesce(l.distinct_listed, 0) END AS BIGINT) AS distinct_listed
FROM verdicts v LEFT JOIN listed l ON v.extract_id = l.extract_id
