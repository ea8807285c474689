SELECT *, turnover_cpr + refi_cpr - burnout_cpr AS total_cpr
FROM (
    SELECT book_id, scenario_id, t, weighted_avg(season * 0.05, balance) AS turnover_cpr,
        weighted_avg(season * 0.40 * response, balance) AS refi_cpr,
        weighted_avg(season * 0.40 * response * (1 - burnout), balance) AS burnout_cpr
    FROM behavioral_parts JOIN live_pools USING (pool_id)
    WHERE finite_months >= 36 AND t < 36
    GROUP BY ALL)
