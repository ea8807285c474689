SELECT pool_id, t, 1 - pow(1 - 6e-2, 1 / 12) AS smm, 1 - pow(1 - smm, 12) AS cpr,
    1::BIGINT AS model_version
FROM valid_pools, range(36) months(t)
