WITH base AS (
    SELECT min(scenario_id) AS base_id FROM rates WHERE finite_months >= 12
), versions AS (
    SELECT model_name, model_version, min(config_id) AS config_id
    FROM valid_configs WHERE model_name IS NOT NULL GROUP BY ALL
), means AS (
    SELECT model_name, v.model_version, p.book_id, weighted_avg(smm, balance) AS smm
    FROM config_speeds JOIN versions v USING (config_id) JOIN live_pools p USING (pool_id), base
    WHERE t < 12 AND coalesce(scenario_id, base_id) = base_id
    GROUP BY ALL
)
SELECT model_name, model_version, book_id, lag(model_version) OVER history AS previous_version,
    lag(smm) OVER history AS previous_smm, smm AS new_smm
FROM means
WINDOW history AS (PARTITION BY model_name, book_id ORDER BY model_version)
QUALIFY previous_version IS NOT NULL
