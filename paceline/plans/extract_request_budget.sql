-- API requests of each complete extract: N listed summaries on pages 1..k (k the first
-- landed page that is not a full 200-element array, every earlier page landed, page k
-- an array) cost floor(N / 200) + 1 list requests, N detail requests and one token call.
WITH runs AS (SELECT DISTINCT extract_id, athlete_id FROM extract_runs),
pages AS (
    SELECT DISTINCT extract_id, page, body,
           CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN json_array_length(body) END AS n
    FROM list_pages
),
stops AS (
    SELECT extract_id, min(page) FILTER (WHERE n IS NULL OR n <> 200) AS k FROM pages GROUP BY 1
),
judged AS (
    SELECT s.extract_id, s.k,
           (SELECT count(*) FROM pages p WHERE p.extract_id = s.extract_id AND p.page >= 1 AND p.page < s.k) AS prefix,
           (SELECT max(n) FROM pages p WHERE p.extract_id = s.extract_id AND p.page = s.k) AS last_n
    FROM stops s
),
complete AS (
    SELECT extract_id, (k - 1) * 200 + last_n AS listed
    FROM judged
    WHERE k IS NOT NULL AND k >= 1 AND prefix = k - 1 AND last_n IS NOT NULL
)
SELECT c.extract_id, r.athlete_id, CAST(c.listed AS BIGINT) AS listed,
       CAST(floor(c.listed / 200) + 1 AS BIGINT) AS list_requests,
       CAST(c.listed AS BIGINT) AS detail_requests,
       CAST(c.listed + floor(c.listed / 200) + 2 AS BIGINT) AS total_requests,
       c.listed + floor(c.listed / 200) + 2 <= 100 AS fits_short_window,
       c.listed + floor(c.listed / 200) + 2 <= 1000 AS fits_day
FROM complete c JOIN runs r ON c.extract_id = r.extract_id
