SELECT update_id, t, pool_id, 1 - pow(1 - 2e-3 * least(age + t + 1, 30), 1 / 12) AS smm,
    0::BIGINT AS model_version
FROM distinct_updates, range(12) months(t)
WHERE is_valid AND NOT is_deleted
