SELECT *, prepaid_principal::DOUBLE / exposure::DOUBLE AS smm, 1 - pow(1 - smm, 12) AS cpr
FROM (
    SELECT servicer_id, report_month, count(*) AS n_pools,
        sum(exposure)::DECIMAL(26, 2) AS exposure,
        sum(prepaid_principal)::DECIMAL(26, 2) AS prepaid_principal
    FROM kept_reports GROUP BY servicer_id, report_month)
