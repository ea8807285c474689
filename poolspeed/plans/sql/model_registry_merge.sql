WITH eligible AS (
    SELECT *, if(model_type = 'REFI_SCURVE', [scurve_floor, scurve_ceiling, scurve_midpoint,
            scurve_steepness, scurve_seasoning_months], [param]) AS used,
        min(config_id) OVER (PARTITION BY model_name, model_version) AS first_id
    FROM valid_configs
    WHERE model_name IS NOT NULL AND model_version BETWEEN 0 AND 4294967295
)
SELECT c.config_id, c.model_name, coalesce(c.model_version, 0) AS model_version,
    CASE WHEN own.config_id IS NULL THEN 'rejected'
         WHEN own.config_id = frozen.config_id THEN 'registered'
         WHEN own.model_type = frozen.model_type AND own.used = frozen.used THEN 'unchanged'
         ELSE 'conflict' END AS outcome,
    frozen.config_id AS frozen_config_id
FROM model_configs c
LEFT JOIN eligible own ON own.config_id = c.config_id
LEFT JOIN eligible frozen ON frozen.config_id = own.first_id
