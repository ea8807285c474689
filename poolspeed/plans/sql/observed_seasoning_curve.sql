SELECT *, 1 - pow(1 - smm, 12) AS cpr, cpr / (2e-3 * least(loan_month, 30)) AS psa_speed
FROM (
    SELECT age + 1 AS loan_month, count(*) AS n_reports, sum(exposure)::DOUBLE AS exposure,
        sum(prepaid_principal)::DOUBLE / sum(exposure)::DOUBLE AS smm
    FROM kept_reports WHERE age >= 0 GROUP BY age)
