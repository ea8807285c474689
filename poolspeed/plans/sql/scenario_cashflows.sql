SELECT pool_id, scenario_id, t, opening AS begin_balance, interest,
    scheduled AS scheduled_principal, prepaid AS prepaid_principal, closing AS end_balance
FROM flows
WHERE model = 'scurve' AND variant = 0 AND t < 12
  AND scenario_id IN (SELECT scenario_id FROM rates WHERE finite_months >= 12)
