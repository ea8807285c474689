SELECT pool_id, list(smm ORDER BY t) AS smm_path, list(cpr ORDER BY t) AS cpr_path,
    0::BIGINT AS model_version
FROM psa_speeds WHERE psa = 150
GROUP BY pool_id
