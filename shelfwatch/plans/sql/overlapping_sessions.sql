WITH pairs AS (
    SELECT a.session_id, a.child_id, a.branch_id, a.checked_in_at, a.checked_out_at,
           (a.branch_id <> b.branch_id) AS elsewhere
    FROM fct_sessions a JOIN fct_sessions b
      ON a.child_id = b.child_id AND a.session_id IS DISTINCT FROM b.session_id
     AND a.checked_in_at < b.checked_out_at AND b.checked_in_at < a.checked_out_at)
SELECT session_id, child_id, branch_id, checked_in_at, checked_out_at, count(*) AS overlaps,
       count(*) FILTER (elsewhere) AS other_branch_overlaps
FROM pairs GROUP BY 1, 2, 3, 4, 5
