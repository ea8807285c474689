WITH fast AS (
    SELECT pool_id, report_month, 1 - pow(1 - smm, 12) AS cpr,
        month_no - 1 IS DISTINCT FROM lag(month_no)
            OVER (PARTITION BY pool_id ORDER BY report_month) AS starts_run
    FROM kept_reports WHERE age >= 0 AND cpr > 3 * 2e-3 * least(age + 1, 30)
), runs AS (
    SELECT *, sum(starts_run::INT) OVER (PARTITION BY pool_id ORDER BY report_month) AS run_no
    FROM fast
)
SELECT pool_id, min(report_month) AS first_month, max(report_month) AS last_month,
    count(*) AS n_months, max(cpr) AS max_cpr
FROM runs GROUP BY pool_id, run_no HAVING n_months >= 3
