SELECT pool_id, scenario_id, t, burnout, smm, cpr
FROM behavioral_speeds WHERE finite_months >= 36 AND t < 36
