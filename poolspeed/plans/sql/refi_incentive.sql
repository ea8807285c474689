SELECT pool_id, scenario_id, t, rate AS mortgage_rate, wac - rate AS incentive
FROM rated_pools, rates
WHERE finite_months >= 12 AND t < 12
