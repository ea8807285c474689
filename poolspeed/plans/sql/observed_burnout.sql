WITH in_the_money AS (
    SELECT *, rank() OVER (PARTITION BY pool_id ORDER BY report_month) - 1 AS prior_months,
        least((age + 1) / 30, 1) * (0.05 + 0.40 / (1 + exp(-400 * (incentive - 0.0075)))) AS cpr
    FROM rated_reports WHERE incentive > 75e-4
)
SELECT prior_months, count(*) AS n_reports,
    sum(prepaid_principal)::DOUBLE / sum(exposure)::DOUBLE AS actual_smm,
    weighted_avg(1 - pow(1 - cpr, 1 / 12), exposure::DOUBLE) AS model_smm,
    actual_smm / model_smm AS ratio
FROM in_the_money GROUP BY prior_months
