SELECT book_id, scenario_id, t, sum(opening - scheduled) AS exposure,
    sum(prepaid) / exposure AS book_smm, 1 - pow(1 - book_smm, 12) AS book_cpr
FROM flows
WHERE model = 'scurve' AND variant = 0 AND t < 120 AND months_left >= 2
  AND scenario_id IN (SELECT scenario_id FROM rates WHERE finite_months >= 120)
GROUP BY book_id, scenario_id, t
