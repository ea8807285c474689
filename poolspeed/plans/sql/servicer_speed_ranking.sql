WITH compared AS (
    SELECT *, (sum(prepaid_principal) OVER cohort)::DOUBLE / (sum(exposure) OVER cohort)::DOUBLE
        AS cohort_smm
    FROM kept_reports WHERE age >= 0 AND wac BETWEEN 0 AND 1 AND isfinite(wac)
    WINDOW cohort AS (PARTITION BY report_month, floor(wac * 200), least(age // 12, 3))
), servicers AS (
    SELECT servicer_id, sum(prepaid_principal)::DOUBLE AS actual,
        sum(exposure::DOUBLE * cohort_smm) AS expected, actual / nullif(expected, 0) AS ratio
    FROM compared GROUP BY servicer_id
)
SELECT *, if(ratio IS NULL, NULL, rank() OVER (ORDER BY round(ratio, 6) DESC NULLS LAST)) AS place
FROM servicers
