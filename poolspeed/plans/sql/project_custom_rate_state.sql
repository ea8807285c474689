WITH RECURSIVE news AS (
    SELECT scenario_id, t, rate, if(rate < min(rate) OVER (PARTITION BY scenario_id ORDER BY t
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1.25, 1) AS media
    FROM rates WHERE finite_months >= 24 AND t < 24
), walk(pool_id, wac, scenario_id, t, survival, smm) AS (
    SELECT pool_id, wac, scenario_id, -1::BIGINT, 1e0, 0e0 FROM rated_pools, scenarios
    UNION ALL
    SELECT pool_id, wac, n.scenario_id, n.t, survival * (1 - smm),
        1 - pow(1 - (0.05 + 0.40 / (1 + exp(-400 * (wac - rate - 0.0075)))
            * survival * (1 - smm) * media), 1 / 12)
    FROM walk w JOIN news n ON n.scenario_id = w.scenario_id AND n.t = w.t + 1
)
SELECT pool_id, scenario_id, t, survival, smm FROM walk WHERE t >= 0
