SELECT pool_id, scenario_id, list(smm ORDER BY t) AS smm_path, list(cpr ORDER BY t) AS cpr_path,
    2::BIGINT AS model_version
FROM scurve_speeds WHERE shift_bp = 0 AND finite_months >= 36 AND t < 36
GROUP BY pool_id, scenario_id
