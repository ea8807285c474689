SELECT pool_id, 'PSA' AS model_type, t, smm, cpr FROM psa_speeds WHERE psa = 200 AND t < 12
UNION ALL
SELECT pool_id, 'CONST_CPR', t, 1 - pow(1 - 6e-2, 1 / 12), 6e-2
FROM valid_pools, range(12) months(t)
