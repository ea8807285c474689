WITH closed AS (
    SELECT *, begin_balance - scheduled_principal - prepaid_principal AS owed
    FROM standing_reports
    WHERE report_month <= DATE '2025-08-01' AND prepaid_principal >= 0 AND owed >= 0
      AND age BETWEEN 0 AND 4294967294 AND wac BETWEEN 0 AND 1 AND isfinite(wac)
    QUALIFY report_month = max(report_month) OVER (PARTITION BY pool_id)
)
SELECT pool_id,
    CASE WHEN report_month IS NULL THEN 'unreported'
         WHEN owed = 0 THEN 'paid off'
         WHEN report_month < DATE '2025-08-01' THEN 'stale'
         WHEN p.pool_id IS NULL THEN 'not on tape'
         WHEN p.age = r.age + 1 AND abs(p.balance - owed::DOUBLE) < 0.005 THEN 'agrees'
         ELSE 'differs' END AS status,
    report_month, coalesce(r.servicer_id, p.servicer_id) AS servicer_id,
    coalesce(r.age + 1, p.age) AS age, coalesce(original_term, 360) AS original_term,
    coalesce(owed::DOUBLE, p.balance) AS balance, coalesce(r.wac, p.wac) AS wac
FROM closed r FULL JOIN pools p USING (pool_id)
