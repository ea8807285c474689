WITH speeds AS (
    SELECT request_id, pool_id, model_version, t,
        if(model_type = 'REFI_SCURVE', r.scenario_id, NULL) AS scenario_id,
        1 - pow(1 - CASE model_type
            WHEN 'CONST_CPR' THEN param
            WHEN 'PSA' THEN least(param * 2e-3 * least(age + t + 1, 30), 1)
            ELSE least((age + t + 1) / greatest(scurve_seasoning_months, 1), 1)
                * (scurve_floor + (scurve_ceiling - scurve_floor)
                    / (1 + exp(-scurve_steepness * (wac - rate - scurve_midpoint))))
            END, 1 / 12) AS smm
    FROM (SELECT *, unnest(range(horizon)) AS t FROM checked_requests WHERE status = 'ok') r
    JOIN valid_configs USING (config_id)
    LEFT JOIN rates USING (scenario_id, t)
    JOIN rated_pools USING (book_id)
)
SELECT request_id, pool_id, model_version, scenario_id, count(*) AS n_months,
    avg(smm) AS mean_smm, arg_max(smm, t) AS last_smm
FROM speeds GROUP BY ALL
