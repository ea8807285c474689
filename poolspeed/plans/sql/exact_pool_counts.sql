-- The distinct counts that fast_pool_counts estimates.
SELECT servicer_id, year(report_month) AS year, count(*), count(DISTINCT pool_id),
    count(DISTINCT pool_id) FILTER (prepaid_principal * 25 > exposure)
FROM kept_reports GROUP BY CUBE (servicer_id, year)
