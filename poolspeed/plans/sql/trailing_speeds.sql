WITH pairs AS (
    SELECT now.pool_id, now.report_month, now.month_no - past.month_no AS back, 1 - past.smm AS stay
    FROM kept_reports now JOIN kept_reports past USING (pool_id)
    WHERE back BETWEEN 0 AND 11
)
SELECT pool_id, report_month,
    if(count(*) FILTER (back < 3) = 3, 1 - pow(product(stay) FILTER (back < 3), 4), NULL) AS cpr_3m,
    if(count(*) = 12, 1 - product(stay), NULL) AS cpr_12m
FROM pairs GROUP BY pool_id, report_month
