-- The manifest of audit_stamps, with each fingerprint's inputs in its place.
SELECT config_id, scenario_id, s.model_version, count(DISTINCT pool_id) AS n_pools,
    count(*) AS n_rows, sum(smm) AS sum_smm, min(smm) AS min_smm, max(smm) AS max_smm,
    [scurve_floor, scurve_ceiling, scurve_midpoint, scurve_steepness,
        scurve_seasoning_months, scenario_id]::VARCHAR AS inputs
FROM config_speeds s JOIN valid_configs USING (config_id) JOIN rates USING (scenario_id, t)
WHERE t < 12 AND finite_months >= 12 GROUP BY ALL ORDER BY config_id, scenario_id
