WITH candidates AS (
    SELECT parish, age_bracket, score_month, child_id, date_of_birth, total_score
    FROM (SELECT *, max(total_score) OVER (PARTITION BY parish, age_bracket, score_month) AS top
          FROM rankings_per_month WHERE repeat_eligible)
    WHERE total_score = top),
read AS (
    SELECT child_id, CAST(date_trunc('month', checked_in_at) AS DATE) AS score_month,
           EXISTS (SELECT 1 FROM spikes s WHERE s.partition_dt = f.partition_dt
                   AND s.branch_id IS NOT DISTINCT FROM f.branch_id) AS spike,
           EXISTS (SELECT 1 FROM concentration c WHERE c.partition_dt = f.partition_dt
                   AND c.branch_id IS NOT DISTINCT FROM f.branch_id
                   AND c.top_child_id IS NOT DISTINCT FROM f.child_id) AS concentrated
    FROM fct_sessions f),
counts AS (
    SELECT child_id, score_month, count(*) AS sessions, count(*) FILTER (spike) AS spike_sessions,
           count(*) FILTER (concentrated) AS concentration_sessions
    FROM read GROUP BY child_id, score_month)
SELECT c.*, coalesce(n.sessions, 0) AS sessions, coalesce(n.spike_sessions, 0) AS spike_sessions,
       coalesce(n.concentration_sessions, 0) AS concentration_sessions, d.total_score AS repeat_free_score
FROM candidates c
LEFT JOIN counts n ON n.child_id IS NOT DISTINCT FROM c.child_id AND n.score_month = c.score_month
LEFT JOIN scores_dedup d ON d.child_id IS NOT DISTINCT FROM c.child_id AND d.parish IS NOT DISTINCT FROM c.parish
     AND d.date_of_birth IS NOT DISTINCT FROM c.date_of_birth AND d.score_month = c.score_month
