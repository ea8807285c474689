SELECT pool_id, t, config_id, model_version, smm
FROM config_speeds
WHERE config_id = assigned_id AND t < 60 AND (scenario_id IS NULL
    OR scenario_id = (SELECT min(scenario_id) FROM rates WHERE finite_months >= 60))
