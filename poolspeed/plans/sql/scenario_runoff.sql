WITH years AS (
    SELECT DISTINCT scenario_id, servicer_id, year_no::INT AS year_no
    FROM live_pools, rates, range(1, 31) numbers(year_no) WHERE finite_months >= 360 AND t = 0
), paid AS (
    SELECT scenario_id, servicer_id, (t // 12 + 1)::INT AS year_no, interest,
        scheduled + prepaid AS principal, if(t % 12 = 11, closing, 0) AS end_balance
    FROM flows
    WHERE model = 'behavioral' AND scenario_id IN (SELECT scenario_id FROM years)
    UNION ALL
    SELECT *, 0, 0, 0 FROM years
)
SELECT scenario_id, servicer_id, year_no, sum(interest) AS interest, sum(principal) AS principal,
    sum(end_balance) AS end_balance
FROM paid GROUP BY ALL
