WITH successive AS (
    SELECT pool_id, report_month, lag(report_month) OVER history AS previous_month,
        month_no - lag(month_no) OVER history AS apart,
        begin_balance - lag(begin_balance - scheduled_principal - prepaid_principal) OVER history
            AS excess
    FROM standing_reports
    WINDOW history AS (PARTITION BY pool_id ORDER BY report_month)
)
SELECT pool_id, report_month, previous_month,
    CASE WHEN apart > 1 THEN 'gap' WHEN excess IS NULL THEN 'incomplete'
         WHEN excess <> 0 THEN 'balance' END AS kind,
    if(kind = 'balance', excess, NULL)::DECIMAL(18, 2) AS difference
FROM successive WHERE previous_month IS NOT NULL AND kind IS NOT NULL
