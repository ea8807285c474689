SELECT *, 1 - pow(1 - smm, 12) AS cpr
FROM (
    SELECT servicer_id, (25 * floor(incentive * 400))::INT AS incentive_bp, count(*) AS n_reports,
        sum(exposure)::DOUBLE AS exposure,
        sum(prepaid_principal)::DOUBLE / sum(exposure)::DOUBLE AS smm
    FROM rated_reports WHERE age >= 29 GROUP BY servicer_id, incentive_bp)
