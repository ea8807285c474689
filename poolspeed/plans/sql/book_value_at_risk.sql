WITH sound AS (
    FROM market_rates WHERE mortgage_rate BETWEEN 0 AND 1 AND isfinite(mortgage_rate)
), shocks AS (
    SELECT later.report_month, later.mortgage_rate - earlier.mortgage_rate AS shock
    FROM sound later JOIN sound earlier
        ON later.report_month = earlier.report_month + INTERVAL 1 MONTH
    UNION ALL SELECT NULL, 0
), shocked AS (
    SELECT pool_id, book_id, balance, wac, shock, t, rate + shock AS shocked_rate,
        original_term - age - t AS months_left,
        if(wac = 0 OR months_left = 1, 1 / months_left,
            wac / 12 / (pow(1 + wac / 12, months_left) - 1)) AS due_share,
        least((age + t + 1) / 30, 1)
            * (0.05 + 0.40 / (1 + exp(-400 * (wac - shocked_rate - 0.0075)))) AS cpr,
        if(t = 359, 0, (1 - due_share) * pow(1 - cpr, 1 / 12)) AS staying
    FROM live_pools, (SELECT DISTINCT shock FROM shocks), rates
    WHERE scenario_id = (SELECT min(scenario_id) FROM rates WHERE sane_months >= 360)
      AND t < 360 AND months_left > 0
), payments AS (
    SELECT book_id, shock, (wac / 12 + 1 - staying) / product(1 + shocked_rate / 12) OVER path
        * balance * coalesce(product(staying)
            OVER (path ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS worth
    FROM shocked
    WINDOW path AS (PARTITION BY pool_id, shock ORDER BY t)
), books AS (
    SELECT book_id, count(report_month) AS n_shocks, ceil(n_shocks / 100)::BIGINT AS k,
        max(worth) FILTER (report_month IS NULL) AS base_value,
        list(worth ORDER BY worth) FILTER (report_month IS NOT NULL) AS worst_first
    FROM (SELECT book_id, shock, sum(worth) AS worth FROM payments GROUP BY ALL)
    JOIN shocks USING (shock)
    GROUP BY book_id
)
SELECT book_id, n_shocks, base_value, base_value - worst_first[k] AS value_at_risk,
    base_value - list_avg(worst_first[:k]) AS expected_shortfall
FROM books WHERE n_shocks > 0
