WITH pairs AS (
    SELECT dealer, smm, if(speed_unit = 'smm', speed, 1 - pow(1 - speed, 1 / 12)) AS quoted
    FROM kept_reports JOIN tidy_quotes USING (pool_id)
    WHERE dealer <> '' AND speed_unit IN ('smm', 'cpr')
      AND speed BETWEEN 0 AND 1 AND isfinite(speed)
      AND epoch_us(quoted_at) >= epoch_us(report_month - 60)
      AND epoch_us(quoted_at) < epoch_us(report_month)
    QUALIFY row_number() OVER (
        PARTITION BY pool_id, report_month, dealer ORDER BY quoted_at DESC, quote_id DESC) = 1
)
SELECT dealer, count(*) AS n_pairs, avg(quoted) AS quoted_smm, avg(smm) AS actual_smm,
    avg(abs(quoted - smm)) AS mean_abs_error
FROM pairs GROUP BY dealer
