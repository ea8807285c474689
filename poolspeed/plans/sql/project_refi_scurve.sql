SELECT pool_id, scenario_id, t, smm, cpr, 2::BIGINT AS model_version
FROM scurve_speeds WHERE shift_bp = 0 AND finite_months >= 36 AND t < 36
