SELECT pool_id, t, 1 - pow(1 - 2e-3 * least(age + t + 1, 30), 1 / 12) AS smm, update_id
FROM valid_updated_pools, range(36) months(t)
