-- Staging, silver and gold layers over the four raw tables, as a WITH list.
-- Parsing rules: ISO time text becomes the wall-clock time as written (offset
-- dropped, milliseconds kept); minutes are an optional minus and digits;
-- the auto flag is true/false in any case.  A sent value that fails sets the
-- row aside.
WITH
co_parsed AS (
  SELECT
    envelope.event_id AS event_id, payload.session_id AS session_id,
    payload.child_id AS child_id, payload.branch_id AS branch_id,
    payload.librarian_id AS librarian_id, payload.client_id AS client_id,
    payload.parish AS parish, payload.date_of_birth AS date_of_birth,
    envelope.source_system AS source_system, envelope.schema_version AS schema_version,
    payload.books AS books, dt AS partition_dt,
    payload.checked_in_at AS raw_in, payload.checked_out_at AS raw_out,
    payload.minutes_read AS raw_minutes, payload.auto_checkout AS raw_auto,
    CASE WHEN regexp_full_match(payload.checked_in_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
         THEN try_cast(substr(payload.checked_in_at, 1, 10) || ' ' || substr(payload.checked_in_at, 12, 8)
                       || substr(regexp_extract(payload.checked_in_at, '^.{19}(\.[0-9]+)', 1), 1, 4) AS TIMESTAMP) END AS p_in,
    CASE WHEN regexp_full_match(payload.checked_out_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
         THEN try_cast(substr(payload.checked_out_at, 1, 10) || ' ' || substr(payload.checked_out_at, 12, 8)
                       || substr(regexp_extract(payload.checked_out_at, '^.{19}(\.[0-9]+)', 1), 1, 4) AS TIMESTAMP) END AS p_out,
    CASE WHEN regexp_full_match(payload.minutes_read, '-?[0-9]+') THEN try_cast(payload.minutes_read AS INTEGER) END AS p_minutes,
    CASE lower(payload.auto_checkout) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS p_auto
  FROM bronze_checkouts_raw
  WHERE event_type = 'checkout'
),
co_checked AS (
  SELECT *,
    CASE WHEN raw_in IS NOT NULL AND p_in IS NULL THEN 'checked_in_at'
         WHEN raw_out IS NOT NULL AND p_out IS NULL THEN 'checked_out_at'
         WHEN raw_minutes IS NOT NULL AND p_minutes IS NULL THEN 'minutes_read'
         WHEN raw_auto IS NOT NULL AND p_auto IS NULL THEN 'auto_checkout' END AS reason,
    CASE WHEN raw_minutes IS NOT NULL AND p_minutes IS NULL THEN 'minutes_read'
         WHEN raw_auto IS NOT NULL AND p_auto IS NULL THEN 'auto_checkout' END AS value_reason
  FROM co_parsed
),
stg_checkouts AS (
  SELECT event_id, session_id, child_id, branch_id, librarian_id,
         p_in AS checked_in_at, p_out AS checked_out_at, p_minutes AS minutes_read,
         p_auto AS is_auto_checkout, client_id, parish, date_of_birth, source_system,
         schema_version, partition_dt
  FROM co_checked
  WHERE reason IS NULL AND p_out IS NOT NULL AND p_out >= p_in
),
stg_checkout_events AS (
  SELECT event_id, session_id, child_id, branch_id, librarian_id,
         raw_in AS checked_in_at, raw_out AS checked_out_at, p_minutes AS minutes_read,
         coalesce(p_auto, FALSE) AS is_auto_checkout, client_id, source_system,
         schema_version, books, partition_dt
  FROM co_checked
  WHERE value_reason IS NULL AND raw_out IS NOT NULL AND raw_out >= raw_in
),
quarantine AS (
  SELECT event_id, session_id, partition_dt, reason,
         CASE reason WHEN 'checked_in_at' THEN raw_in WHEN 'checked_out_at' THEN raw_out
                     WHEN 'minutes_read' THEN raw_minutes ELSE raw_auto END AS raw_value
  FROM co_checked WHERE reason IS NOT NULL
),
fct_sessions AS (
  SELECT session_id, child_id, branch_id, librarian_id, checked_in_at, checked_out_at,
         minutes_read, is_auto_checkout, client_id, source_system, schema_version, partition_dt
  FROM (SELECT *, row_number() OVER (PARTITION BY session_id
                                     ORDER BY checked_out_at DESC, event_id DESC NULLS LAST) AS rn
        FROM stg_checkouts) WHERE rn = 1
),
book_elems AS (
  SELECT session_id, child_id, branch_id, event_id, checked_out_at, is_auto_checkout, partition_dt,
         b.book_title AS book_title, b.book_genre AS book_genre, b.notes AS notes,
         lower(nullif(trim(b.book_title, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '')) AS norm_title
  FROM (SELECT *, unnest(books) AS b FROM stg_checkout_events)
),
book_rows AS (
  SELECT *, upper(md5(norm_title)) AS book_key FROM book_elems WHERE norm_title IS NOT NULL
),
dim_bk AS (
  SELECT book_key, max(book_title) AS book_title, max(book_genre) AS book_genre
  FROM book_rows GROUP BY book_key
),
fsb AS (
  SELECT session_id, child_id, branch_id, book_key, notes, checked_out_at, is_auto_checkout,
         partition_dt
  FROM book_rows
),
latest_events AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY session_id
                                             ORDER BY checked_out_at DESC, event_id DESC NULLS LAST) AS rn
                 FROM stg_checkout_events) WHERE rn = 1
),
fsb_dedup AS (
  SELECT session_id, any_value(child_id) AS child_id, any_value(branch_id) AS branch_id, book_key,
         max(notes) AS notes, any_value(checked_out_at) AS checked_out_at,
         any_value(is_auto_checkout) AS is_auto_checkout, any_value(partition_dt) AS partition_dt
  FROM (SELECT l.session_id, l.child_id, l.branch_id, l.checked_out_at, l.is_auto_checkout,
               l.partition_dt, b.notes,
               upper(md5(lower(nullif(trim(b.book_title, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '')))) AS book_key
        FROM (SELECT *, unnest(books) AS b FROM latest_events) l)
  WHERE book_key IS NOT NULL
  GROUP BY session_id, book_key
),
metric_rows AS (
  SELECT s.child_id, coalesce(s.parish, c.parish) AS parish,
         coalesce(s.date_of_birth, c.date_of_birth) AS date_of_birth,
         CAST(date_trunc('month', s.checked_in_at) AS DATE) AS score_month,
         CAST(s.checked_in_at AS DATE) AS visit_date, s.session_id,
         f.session_id AS bridge_session, f.book_key AS bridge_key, d.book_genre
  FROM stg_checkouts s
  LEFT JOIN children_dim c ON c.child_id = s.child_id
  LEFT JOIN fsb f ON f.session_id = s.session_id
  LEFT JOIN dim_bk d ON d.book_key = f.book_key
),
metrics AS (
  SELECT child_id, parish, date_of_birth, score_month,
         count(DISTINCT visit_date) AS visit_days, count(DISTINCT session_id) AS total_sessions,
         count(DISTINCT bridge_session) AS sessions_with_books,
         count(bridge_key) AS total_books, count(DISTINCT book_genre) AS genre_count,
         CASE WHEN count(DISTINCT session_id) = 0 THEN 0.0
              ELSE count(DISTINCT bridge_session)::DOUBLE / count(DISTINCT session_id) END AS completeness_ratio
  FROM metric_rows GROUP BY child_id, parish, date_of_birth, score_month
),
latest_checkouts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY session_id
                                             ORDER BY checked_out_at DESC, event_id DESC NULLS LAST) AS rn
                 FROM stg_checkouts) WHERE rn = 1
),
metric_rows_dedup AS (
  SELECT s.child_id, coalesce(s.parish, c.parish) AS parish,
         coalesce(s.date_of_birth, c.date_of_birth) AS date_of_birth,
         CAST(date_trunc('month', s.checked_in_at) AS DATE) AS score_month,
         CAST(s.checked_in_at AS DATE) AS visit_date, s.session_id,
         f.session_id AS bridge_session, f.book_key AS bridge_key, d.book_genre
  FROM latest_checkouts s
  LEFT JOIN (SELECT DISTINCT child_id, parish, date_of_birth FROM children_dim) c ON c.child_id = s.child_id
  LEFT JOIN fsb_dedup f ON f.session_id = s.session_id
  LEFT JOIN dim_bk d ON d.book_key = f.book_key
),
metrics_dedup AS (
  SELECT child_id, parish, date_of_birth, score_month,
         count(DISTINCT visit_date) AS visit_days, count(DISTINCT session_id) AS total_sessions,
         count(DISTINCT bridge_session) AS sessions_with_books,
         count(bridge_key) AS total_books, count(DISTINCT book_genre) AS genre_count,
         CASE WHEN count(DISTINCT session_id) = 0 THEN 0.0
              ELSE count(DISTINCT bridge_session)::DOUBLE / count(DISTINCT session_id) END AS completeness_ratio
  FROM metric_rows_dedup GROUP BY child_id, parish, date_of_birth, score_month
),
scores AS (
  SELECT child_id, parish, date_of_birth, visit_days, total_sessions, total_books, genre_count,
         completeness_ratio, c1 AS consistency_score, c2 AS volume_score, c3 AS diversity_score,
         c4 AS completeness_score, floor((c1 + c2 + c3 + c4) * 100 + 0.5) / 100 AS total_score,
         score_month
  FROM (SELECT *,
          floor(least(visit_days::DOUBLE / 16, 1.0) * 40 * 100 + 0.5) / 100 AS c1,
          floor(least(total_books::DOUBLE / 20, 1.0) * 30 * 100 + 0.5) / 100 AS c2,
          floor(least(genre_count::DOUBLE / 5, 1.0) * 20 * 100 + 0.5) / 100 AS c3,
          floor(coalesce(completeness_ratio, 1.0) * 10 * 100 + 0.5) / 100 AS c4
        FROM metrics)
),
scores_dedup AS (
  SELECT child_id, parish, date_of_birth, visit_days, total_sessions, total_books, genre_count,
         completeness_ratio, c1 AS consistency_score, c2 AS volume_score, c3 AS diversity_score,
         c4 AS completeness_score, floor((c1 + c2 + c3 + c4) * 100 + 0.5) / 100 AS total_score,
         score_month
  FROM (SELECT *,
          floor(least(visit_days::DOUBLE / 16, 1.0) * 40 * 100 + 0.5) / 100 AS c1,
          floor(least(total_books::DOUBLE / 20, 1.0) * 30 * 100 + 0.5) / 100 AS c2,
          floor(least(genre_count::DOUBLE / 5, 1.0) * 20 * 100 + 0.5) / 100 AS c3,
          floor(coalesce(completeness_ratio, 1.0) * 10 * 100 + 0.5) / 100 AS c4
        FROM metrics_dedup)
),
awards AS (
  SELECT child_id,
         CASE WHEN regexp_full_match(score_month, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(score_month AS DATE) END AS award_month
  FROM monthly_honorees
),
bracketed AS (
  SELECT * FROM (
    SELECT s.*, CASE WHEN dob IS NULL THEN 'Unknown'
                     WHEN age < 6 THEN NULL WHEN age < 12 THEN 'Primary' ELSE 'Secondary' END AS age_bracket
    FROM (SELECT *, year(score_month) - year(dob)
                    - CASE WHEN month(score_month) < month(dob)
                             OR (month(score_month) = month(dob) AND day(score_month) < day(dob)) THEN 1 ELSE 0 END AS age
          FROM (SELECT *, CASE WHEN regexp_full_match(date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                               THEN try_cast(date_of_birth AS DATE) END AS dob FROM scores)) s)
  WHERE age_bracket IS NOT NULL
),
bracketed_dedup AS (
  SELECT * FROM (
    SELECT s.*, CASE WHEN dob IS NULL THEN 'Unknown'
                     WHEN age < 6 THEN NULL WHEN age < 12 THEN 'Primary' ELSE 'Secondary' END AS age_bracket
    FROM (SELECT *, year(score_month) - year(dob)
                    - CASE WHEN month(score_month) < month(dob)
                             OR (month(score_month) = month(dob) AND day(score_month) < day(dob)) THEN 1 ELSE 0 END AS age
          FROM (SELECT *, CASE WHEN regexp_full_match(date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                               THEN try_cast(date_of_birth AS DATE) END AS dob FROM scores_dedup)) s)
  WHERE age_bracket IS NOT NULL
),
ranking_pairs AS (
  SELECT b.*, a.award_month,
         (a.award_month BETWEEN b.score_month - INTERVAL 3 MONTH AND b.score_month - INTERVAL 1 MONTH) AS hit
  FROM bracketed b LEFT JOIN awards a ON a.child_id = b.child_id
),
rankings AS (
  SELECT child_id, parish, date_of_birth, age_bracket, visit_days, total_sessions, total_books,
         genre_count, consistency_score, volume_score, diversity_score, completeness_score,
         total_score,
         row_number() OVER (PARTITION BY parish, age_bracket, score_month
                            ORDER BY total_score DESC NULLS LAST, child_id ASC NULLS LAST,
                                     date_of_birth ASC NULLS LAST, award_month ASC NULLS LAST) AS parish_rank,
         NOT coalesce(bool_or(coalesce(hit, FALSE)) OVER (PARTITION BY child_id), FALSE) AS repeat_eligible,
         score_month
  FROM ranking_pairs
),
rankings_per_month AS (
  SELECT child_id, parish, date_of_birth, age_bracket, total_score,
         row_number() OVER (PARTITION BY parish, age_bracket, score_month
                            ORDER BY total_score DESC NULLS LAST, child_id ASC NULLS LAST,
                                     date_of_birth ASC NULLS LAST) AS parish_rank,
         NOT EXISTS (SELECT 1 FROM awards a WHERE a.child_id = b.child_id
                     AND a.award_month BETWEEN b.score_month - INTERVAL 3 MONTH
                                           AND b.score_month - INTERVAL 1 MONTH) AS repeat_eligible,
         score_month
  FROM bracketed b
),
rankings_corrected AS (
  SELECT child_id, parish, date_of_birth, age_bracket, total_score,
         row_number() OVER (PARTITION BY parish, age_bracket, score_month
                            ORDER BY total_score DESC NULLS LAST, child_id ASC NULLS LAST,
                                     date_of_birth ASC NULLS LAST) AS parish_rank,
         NOT EXISTS (SELECT 1 FROM awards a WHERE a.child_id = b.child_id
                     AND a.award_month BETWEEN b.score_month - INTERVAL 3 MONTH
                                           AND b.score_month - INTERVAL 1 MONTH) AS repeat_eligible,
         score_month
  FROM bracketed_dedup b
),
fs_branch AS (
  SELECT f.*, d.branch_name, d.parish AS branch_parish, d.county
  FROM fct_sessions f LEFT JOIN dim_branches d ON d.branch_id = f.branch_id
),
bdc AS (
  SELECT partition_dt, branch_id, any_value(branch_name) AS branch_name,
         any_value(branch_parish) AS parish, count(*) AS sessions_on_day,
         count(DISTINCT child_id) AS unique_children
  FROM fs_branch GROUP BY partition_dt, branch_id
),
baseline AS (
  SELECT partition_dt, branch_id, branch_name, parish, sessions_on_day,
         floor(avg(sessions_on_day) OVER w * 100 + 0.5) / 100 AS rolling_avg_28d,
         count(*) OVER w AS days_in_window
  FROM bdc
  WINDOW w AS (PARTITION BY branch_id ORDER BY partition_dt ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
),
spikes AS (
  SELECT partition_dt, branch_id, branch_name, parish, sessions_on_day, rolling_avg_28d,
         floor(sessions_on_day / rolling_avg_28d * 100 + 0.5) / 100 AS spike_ratio,
         CAST(sessions_on_day AS VARCHAR) || ' sessions vs 28-day avg of ' || CAST(rolling_avg_28d AS VARCHAR)
           || ' (' || CAST(floor(sessions_on_day / rolling_avg_28d * 10 + 0.5) / 10 AS VARCHAR) || 'x baseline)' AS notes
  FROM baseline
  WHERE sessions_on_day >= 5 AND days_in_window >= 7 AND rolling_avg_28d > 0
    AND sessions_on_day / rolling_avg_28d >= 3.0
),
spine AS (
  SELECT b.branch_id, CAST(g.d AS DATE) AS day
  FROM (SELECT branch_id, min(CAST(partition_dt AS DATE)) AS first_day FROM bdc GROUP BY branch_id) b,
       (SELECT max(CAST(partition_dt AS DATE)) AS last_day FROM bdc) m,
       LATERAL (SELECT unnest(generate_series(b.first_day, m.last_day, INTERVAL 1 DAY)) AS d) g
),
calendar_baseline AS (
  SELECT * FROM (
    SELECT s.day, s.branch_id, b.partition_dt, b.branch_name, b.parish, b.sessions_on_day,
           floor(avg(coalesce(b.sessions_on_day, 0)) OVER w * 100 + 0.5) / 100 AS rolling_avg_28d,
           count(*) OVER w AS days_in_window
    FROM spine s LEFT JOIN bdc b
      ON b.branch_id IS NOT DISTINCT FROM s.branch_id AND CAST(b.partition_dt AS DATE) = s.day
    WINDOW w AS (PARTITION BY s.branch_id ORDER BY s.day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
  WHERE partition_dt IS NOT NULL
),
spikes_calendar AS (
  SELECT partition_dt, branch_id, branch_name, parish, sessions_on_day, rolling_avg_28d,
         floor(sessions_on_day / rolling_avg_28d * 100 + 0.5) / 100 AS spike_ratio,
         CAST(sessions_on_day AS VARCHAR) || ' sessions vs 28-day avg of ' || CAST(rolling_avg_28d AS VARCHAR)
           || ' (' || CAST(floor(sessions_on_day / rolling_avg_28d * 10 + 0.5) / 10 AS VARCHAR) || 'x baseline)' AS notes
  FROM calendar_baseline
  WHERE sessions_on_day >= 5 AND days_in_window >= 7 AND rolling_avg_28d > 0
    AND sessions_on_day / rolling_avg_28d >= 3.0
),
active_branches AS (
  SELECT DISTINCT branch_id, branch_name, parish FROM bdc WHERE partition_dt >= '2025-12-04'
),
silences AS (
  SELECT d.partition_dt, a.branch_id, a.branch_name, a.parish, CAST(0 AS BIGINT) AS sessions_on_day,
         'No sessions recorded at ' || a.branch_name || ' on ' || d.partition_dt
           || ' despite activity in the past 28 days' AS notes
  FROM (SELECT DISTINCT partition_dt FROM bdc WHERE partition_dt >= '2025-12-25') d
  CROSS JOIN active_branches a
  WHERE NOT EXISTS (SELECT 1 FROM bdc x WHERE x.partition_dt = d.partition_dt AND x.branch_id = a.branch_id)
),
silences_calendar AS (
  SELECT d.partition_dt, a.branch_id, a.branch_name, a.parish, CAST(0 AS BIGINT) AS sessions_on_day,
         'No sessions recorded at ' || a.branch_name || ' on ' || d.partition_dt
           || ' despite activity in the past 28 days' AS notes
  FROM (SELECT strftime(CAST(g AS DATE), '%Y-%m-%d') AS partition_dt
        FROM unnest(generate_series(DATE '2025-12-25', DATE '2026-01-01', INTERVAL 1 DAY)) t(g)) d
  CROSS JOIN active_branches a
  WHERE NOT EXISTS (SELECT 1 FROM bdc x WHERE x.partition_dt = d.partition_dt AND x.branch_id = a.branch_id)
),
child_day AS (
  SELECT partition_dt, branch_id, child_id, count(*) AS child_sessions
  FROM fct_sessions GROUP BY partition_dt, branch_id, child_id
),
concentration AS (
  SELECT c.partition_dt, c.branch_id, b.branch_name, b.parish, b.sessions_on_day,
         c.child_id AS top_child_id, c.child_sessions AS top_child_sessions,
         floor(c.child_sessions::DOUBLE / b.sessions_on_day * 100 * 10 + 0.5) / 10 AS top_child_pct,
         'Child ' || c.child_id || ' accounts for ' || CAST(c.child_sessions AS VARCHAR) || ' of '
           || CAST(b.sessions_on_day AS VARCHAR) || ' sessions ('
           || CAST(floor(c.child_sessions::DOUBLE / b.sessions_on_day * 100 * 10 + 0.5) / 10 AS VARCHAR) || '%)' AS notes
  FROM child_day c JOIN bdc b ON b.partition_dt = c.partition_dt AND b.branch_id = c.branch_id
  WHERE b.sessions_on_day >= 4 AND c.child_sessions::DOUBLE / b.sessions_on_day >= 0.5
    AND c.child_sessions = (SELECT max(x.child_sessions) FROM child_day x
                            WHERE x.partition_dt = c.partition_dt AND x.branch_id = c.branch_id)
),
anomalies AS (
  SELECT partition_dt, branch_id, branch_name, parish, 'SPIKE' AS flag_type, sessions_on_day,
         rolling_avg_28d, spike_ratio, CAST(NULL AS VARCHAR) AS top_child_id,
         CAST(NULL AS BIGINT) AS top_child_sessions, CAST(NULL AS DOUBLE) AS top_child_pct, notes,
         '2026-01-01 06:00:00' AS flagged_at FROM spikes
  UNION ALL
  SELECT partition_dt, branch_id, branch_name, parish, 'SILENCE', sessions_on_day, NULL, NULL, NULL,
         NULL, NULL, notes, '2026-01-01 06:00:00' FROM silences
  UNION ALL
  SELECT partition_dt, branch_id, branch_name, parish, 'CHILD_CONCENTRATION', sessions_on_day, NULL,
         NULL, top_child_id, top_child_sessions, top_child_pct, notes, '2026-01-01 06:00:00'
  FROM concentration
),
anomalies_calendar AS (
  SELECT partition_dt, branch_id, branch_name, parish, 'SPIKE' AS flag_type, sessions_on_day,
         rolling_avg_28d, spike_ratio, CAST(NULL AS VARCHAR) AS top_child_id,
         CAST(NULL AS BIGINT) AS top_child_sessions, CAST(NULL AS DOUBLE) AS top_child_pct, notes,
         '2026-01-01 06:00:00' AS flagged_at FROM spikes_calendar
  UNION ALL
  SELECT partition_dt, branch_id, branch_name, parish, 'SILENCE', sessions_on_day, NULL, NULL, NULL,
         NULL, NULL, notes, '2026-01-01 06:00:00' FROM silences_calendar
  UNION ALL
  SELECT partition_dt, branch_id, branch_name, parish, 'CHILD_CONCENTRATION', sessions_on_day, NULL,
         NULL, top_child_id, top_child_sessions, top_child_pct, notes, '2026-01-01 06:00:00'
  FROM concentration
),
branch_daily AS (
  SELECT partition_dt, branch_name, branch_parish AS parish, county, count(*) AS total_sessions,
         CAST(sum(minutes_read) AS BIGINT) AS total_minutes_read,
         floor(avg(minutes_read) * 10 + 0.5) / 10 AS avg_minutes_per_session,
         count(DISTINCT child_id) AS unique_readers,
         CAST(count(*) FILTER (WHERE is_auto_checkout) AS BIGINT) AS auto_checkout_sessions
  FROM fs_branch GROUP BY partition_dt, branch_name, branch_parish, county
),
bronze_health AS (
  SELECT dt AS partition_dt, count(*) AS raw_events,
         count(*) FILTER (WHERE event_type = 'checkout') AS raw_checkout_events,
         count(*) FILTER (WHERE event_type = 'checkin') AS raw_checkin_events,
         count(*) FILTER (WHERE envelope.event_id IS NULL) AS missing_event_id,
         count(*) FILTER (WHERE payload.session_id IS NULL) AS missing_session_id,
         count(*) FILTER (WHERE payload.branch_id IS NULL) AS missing_branch_id,
         count(*) FILTER (WHERE payload.checked_in_at IS NULL) AS missing_checked_in_at,
         count(*) FILTER (WHERE payload.checked_out_at IS NULL) AS missing_checked_out_at,
         count(*) FILTER (WHERE payload.minutes_read IS NULL) AS missing_minutes_read
  FROM bronze_checkouts_raw GROUP BY dt
),
-- keeps the trailing comma handling uniform
noop AS (SELECT 1 AS x)
