-- Per landed snapshot file: athlete (the number between the second and third '/'),
-- landing time, lines, non-blank documents, failing lines, whether a strict load would
-- succeed, and whether it is its athlete's newest file (latest landing, then path).
WITH declared(name, kind) AS (
    -- The 73 declared activity columns and their declared types.
    VALUES
        ('resource_state', 'INT64'),
        ('athlete', 'JSON'),
        ('name', 'STRING'),
        ('distance', 'FLOAT64'),
        ('moving_time', 'INT64'),
        ('elapsed_time', 'INT64'),
        ('total_elevation_gain', 'FLOAT64'),
        ('type', 'STRING'),
        ('sport_type', 'STRING'),
        ('workout_type', 'INT64'),
        ('id', 'INT64'),
        ('start_date', 'TIMESTAMP'),
        ('start_date_local', 'TIMESTAMP'),
        ('timezone', 'STRING'),
        ('utc_offset', 'FLOAT64'),
        ('location_city', 'STRING'),
        ('location_state', 'STRING'),
        ('location_country', 'STRING'),
        ('achievement_count', 'INT64'),
        ('kudos_count', 'INT64'),
        ('comment_count', 'INT64'),
        ('athlete_count', 'INT64'),
        ('photo_count', 'INT64'),
        ('map', 'JSON'),
        ('trainer', 'BOOL'),
        ('commute', 'BOOL'),
        ('manual', 'BOOL'),
        ('private', 'BOOL'),
        ('visibility', 'STRING'),
        ('flagged', 'BOOL'),
        ('gear_id', 'INT64'),
        ('start_latlng', 'ARRAY<FLOAT64>'),
        ('end_latlng', 'ARRAY<FLOAT64>'),
        ('average_speed', 'FLOAT64'),
        ('max_speed', 'FLOAT64'),
        ('average_cadence', 'FLOAT64'),
        ('average_watts', 'FLOAT64'),
        ('max_watts', 'INT64'),
        ('weighted_average_watts', 'INT64'),
        ('kilojoules', 'FLOAT64'),
        ('device_watts', 'BOOL'),
        ('has_heartrate', 'BOOL'),
        ('average_heartrate', 'FLOAT64'),
        ('max_heartrate', 'FLOAT64'),
        ('heartrate_opt_out', 'BOOL'),
        ('display_hide_heartrate_option', 'BOOL'),
        ('elev_high', 'FLOAT64'),
        ('elev_low', 'FLOAT64'),
        ('upload_id', 'INT64'),
        ('upload_id_str', 'STRING'),
        ('external_id', 'STRING'),
        ('from_accepted_tag', 'BOOL'),
        ('pr_count', 'INT64'),
        ('total_photo_count', 'INT64'),
        ('has_kudoed', 'BOOL'),
        ('suffer_score', 'FLOAT64'),
        ('description', 'STRING'),
        ('calories', 'FLOAT64'),
        ('perceived_exertion', 'FLOAT64'),
        ('prefer_perceived_exertion', 'BOOL'),
        ('segment_efforts', 'JSON'),
        ('splits_metric', 'JSON'),
        ('splits_standard', 'JSON'),
        ('laps', 'JSON'),
        ('best_efforts', 'JSON'),
        ('photos', 'JSON'),
        ('stats_visibility', 'JSON'),
        ('hide_from_home', 'BOOL'),
        ('device_name', 'STRING'),
        ('embed_token', 'STRING'),
        ('private_note', 'STRING'),
        ('similar_activities', 'JSON'),
        ('available_zones', 'JSON')
),
lines AS (
    SELECT snapshot, line_no, line FROM snapshot_lines
    WHERE line IS NOT NULL AND NOT regexp_full_match(line, '\s*')
),
parsed AS (
    SELECT *, json_valid(line) AS valid, CASE WHEN json_valid(line) THEN json_type(line) END AS t FROM lines
),
entries AS (
    SELECT p.snapshot, p.line_no, e.key, e.value, e.type, d.kind
    FROM parsed p, json_each(p.line) e
    LEFT JOIN declared d ON d.name = e.key
    WHERE p.valid AND p.t = 'OBJECT'
),
judged AS (
    SELECT snapshot, line_no, key,
           CASE WHEN kind IS NULL THEN 'unknown'
                WHEN type = 'NULL' OR kind = 'JSON' THEN 'ok'
                WHEN kind = 'INT64' AND (type = 'BIGINT' OR (type = 'UBIGINT' AND TRY_CAST(value AS UBIGINT) <= 9223372036854775807)) THEN 'ok'
                WHEN kind = 'FLOAT64' AND type IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN 'ok'
                WHEN kind = 'BOOL' AND type = 'BOOLEAN' THEN 'ok'
                WHEN kind = 'STRING' AND type = 'VARCHAR' THEN 'ok'
                WHEN kind = 'TIMESTAMP' AND type = 'VARCHAR'
                     AND regexp_full_match(json_extract_string(value, '$'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?)?(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)?$')
                     AND TRY_CAST(json_extract_string(value, '$') AS TIMESTAMPTZ) IS NOT NULL THEN 'ok'
                WHEN kind = 'ARRAY<FLOAT64>' AND type = 'ARRAY'
                     AND (SELECT coalesce(bool_and(x.type IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')), true)
                          FROM json_each(value) x) THEN 'ok'
                ELSE 'bad' END AS verdict
    FROM entries
),
per_line AS (
    SELECT snapshot, line_no,
           string_agg(DISTINCT key, ',' ORDER BY key) FILTER (WHERE verdict = 'unknown') AS unknown,
           string_agg(DISTINCT key, ',' ORDER BY key) FILTER (WHERE verdict = 'bad') AS bad,
           bool_or(key = 'message') AS has_message, bool_or(key = 'id') AS has_id
    FROM judged GROUP BY 1, 2
),
failing AS (
    SELECT p.snapshot, p.line_no,
           CASE WHEN NOT p.valid THEN 'malformed_json'
                WHEN p.t <> 'OBJECT' THEN 'not_object'
                WHEN coalesce(l.has_message, false) AND NOT coalesce(l.has_id, false) THEN 'error_response'
                WHEN l.unknown IS NOT NULL THEN 'unknown_field'
                WHEN l.bad IS NOT NULL THEN 'bad_type' END AS reason,
           CASE WHEN p.valid AND p.t = 'OBJECT' AND NOT (coalesce(l.has_message, false) AND NOT coalesce(l.has_id, false))
                THEN coalesce(l.unknown, l.bad) END AS detail
    FROM parsed p LEFT JOIN per_line l ON l.snapshot = p.snapshot AND l.line_no = p.line_no
),
files AS (
    SELECT snapshot, max(landed_at) AS landed_at, count(*) AS lines,
           count(*) FILTER (WHERE line IS NOT NULL AND NOT regexp_full_match(line, '\s*')) AS documents,
           TRY_CAST(split_part(snapshot, '/', 3) AS BIGINT) AS athlete_id
    FROM snapshot_lines GROUP BY snapshot
),
counted AS (
    SELECT f.*, (SELECT count(*) FROM failing s WHERE s.snapshot = f.snapshot AND s.reason IS NOT NULL) AS failing
    FROM files f
)
SELECT snapshot, athlete_id, landed_at, lines, documents, failing, failing = 0 AS loadable,
       row_number() OVER (PARTITION BY athlete_id ORDER BY landed_at DESC, snapshot DESC) = 1 AS newest
FROM counted
