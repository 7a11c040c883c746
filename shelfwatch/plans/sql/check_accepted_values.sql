SELECT 'flag_type' AS check_name, flag_type AS value, count(*) AS rows FROM anomalies
WHERE flag_type NOT IN ('SPIKE', 'SILENCE', 'CHILD_CONCENTRATION') GROUP BY flag_type
UNION ALL
SELECT 'age_bracket', age_bracket, count(*) FROM rankings
WHERE age_bracket NOT IN ('Primary', 'Secondary', 'Unknown') GROUP BY age_bracket
