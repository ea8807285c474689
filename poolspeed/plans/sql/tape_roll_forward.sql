SELECT pool_id, age + 12 AS age, original_term, closing AS balance, wac,
    closing / flows.balance AS factor
FROM flows WHERE model = 'psa' AND variant = 150 AND t = 11 AND months_left > 1
