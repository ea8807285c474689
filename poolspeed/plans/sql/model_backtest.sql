WITH scored AS (
    SELECT config_id, report_month, smm, exposure::DOUBLE AS weight,
        1 - pow(1 - CASE model_type
            WHEN 'CONST_CPR' THEN param
            WHEN 'PSA' THEN least(param * 2e-3 * least(age + 1, 30), 1)
            ELSE least((age + 1) / greatest(scurve_seasoning_months, 1), 1)
                * (scurve_floor + (scurve_ceiling - scurve_floor)
                    / (1 + exp(-scurve_steepness * (incentive - scurve_midpoint))))
            END, 1 / 12) AS modelled
    FROM rated_reports, valid_configs
)
SELECT config_id, report_month, count(*) AS n_reports, weighted_avg(smm, weight) AS actual_smm,
    weighted_avg(modelled, weight) AS model_smm,
    sqrt(weighted_avg(pow(smm - modelled, 2), weight)) AS rmse
FROM scored GROUP BY ALL
