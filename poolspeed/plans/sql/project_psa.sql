SELECT pool_id, t, loan_month, smm, cpr, 0::BIGINT AS model_version FROM psa_speeds WHERE psa = 100
