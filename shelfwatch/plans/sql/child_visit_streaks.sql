WITH visits AS (
  SELECT DISTINCT child_id, CAST(checked_in_at AS DATE) AS d FROM fct_sessions WHERE child_id IS NOT NULL
),
starts AS (
  SELECT v.child_id, v.d FROM visits v
  WHERE NOT EXISTS (SELECT 1 FROM visits p WHERE p.child_id = v.child_id AND p.d = v.d - 1)
),
runs AS (
  SELECT s.child_id, s.d AS start,
         (SELECT count(*) FROM visits x WHERE x.child_id = s.child_id AND x.d >= s.d
            AND x.d < coalesce((SELECT min(n.d) FROM starts n WHERE n.child_id = s.child_id AND n.d > s.d), DATE '9999-12-31')) AS len
  FROM starts s
)
SELECT r.child_id, (SELECT count(*) FROM visits v WHERE v.child_id = r.child_id) AS visit_days,
       r.len AS longest_streak_days, r.start AS streak_start
FROM (SELECT *, row_number() OVER (PARTITION BY child_id ORDER BY len DESC, start ASC) AS rn FROM runs) r
WHERE rn = 1
