SELECT pool_id, t, age + t + 1 AS loan_month FROM valid_pools, range(12) months(t)
