WITH starts AS (
    SELECT DISTINCT branch_id, checked_in_at AS moment FROM fct_sessions),
open_then AS (
    SELECT s.branch_id, s.moment, count(f.checked_in_at) AS n
    FROM starts s LEFT JOIN fct_sessions f
      ON s.branch_id IS NOT DISTINCT FROM f.branch_id
     AND f.checked_in_at <= s.moment AND s.moment < f.checked_out_at
    GROUP BY s.branch_id, s.moment)
SELECT branch_id, CAST(moment AS DATE) AS visit_date, max(n) AS peak_sessions,
       arg_min(moment, (-n, moment)) AS peak_at
FROM open_then GROUP BY branch_id, CAST(moment AS DATE)
