SELECT pool_id, config_id, t, smm, model_version
FROM config_speeds WHERE scenario_id IS NULL AND t < 12
