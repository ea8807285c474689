WITH steps AS (
    SELECT config_id, cpr, smm,
        smm - lag(smm) OVER (PARTITION BY config_id, pool_id ORDER BY t) AS step
    FROM config_speeds WHERE scenario_id IS NULL
)
SELECT config_id, count(*) AS n_values, count(*) FILTER (step > 1e-12) AS n_rising,
    count(*) FILTER (step < -1e-12) AS n_falling, count(*) FILTER (cpr = 1) AS n_capped,
    min(smm) AS min_smm, max(smm) AS max_smm,
    count(*) FILTER (abs(1 - pow(1 - (1 - pow(1 - smm, 12)), 1 / 12) - smm) > 1e-12)
        AS n_round_trip_errors
FROM steps GROUP BY config_id
