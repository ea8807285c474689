-- Each servicer's monthly CPRs in order, whose quantiles speed_quantiles estimates.
SELECT servicer_id, list(1 - pow(1 - smm, 12) ORDER BY smm) AS speeds
FROM kept_reports GROUP BY ALL ORDER BY servicer_id
