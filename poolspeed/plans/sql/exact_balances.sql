-- The year-end balances that rep_line_runoff estimates.
SELECT scenario_id, t // 12 + 1 AS year, sum(closing) FROM flows
WHERE model = 'scurve' AND variant = 0 AND t % 12 = 11
  AND scenario_id IN (SELECT scenario_id FROM rates WHERE finite_months >= 360)
GROUP BY ALL
