WITH compared AS (
    SELECT model_version::BIGINT AS model_version, pool_id, t,
        if(old.age IS NULL, NULL,
            1 - pow(1 - speed * 2e-3 * least(old.age + t + 1, 30), 1 / 12)) AS golden_smm,
        if(new.age IS NULL, NULL,
            1 - pow(1 - speed * 2e-3 * least(new.age + t + 1, 30), 1 / 12)) AS candidate_smm
    FROM valid_pools old FULL JOIN valid_updated_pools new USING (pool_id),
        (VALUES (1, 1e0), (2, 15e-1)) versions(model_version, speed), range(12) months(t)
)
SELECT model_version, pool_id, t,
    CASE WHEN candidate_smm IS NULL THEN 'missing' WHEN golden_smm IS NULL THEN 'extra'
         WHEN abs(golden_smm - candidate_smm) > 1e-12 THEN 'changed' END AS kind,
    golden_smm, candidate_smm
FROM compared WHERE kind IS NOT NULL
