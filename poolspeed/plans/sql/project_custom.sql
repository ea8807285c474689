SELECT pool_id, t, 1 - pow(1 - wac * pow(0.9, t), 1 / 12) AS smm, 7::BIGINT AS model_version
FROM rated_pools, range(12) months(t)
WHERE wac BETWEEN 0 AND 1
