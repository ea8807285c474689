WITH discounted AS (
    SELECT pool_id, variant, 100 * (interest + principal_with_balloon) * discount / balance AS worth
    FROM flows
    WHERE model = 'scurve'
      AND scenario_id = (SELECT min(scenario_id) FROM rates WHERE sane_months >= 360)
)
SELECT pool_id, sum(worth) FILTER (variant = 0) AS price_base,
    sum(worth) FILTER (variant < 0) AS price_down, sum(worth) FILTER (variant > 0) AS price_up,
    (price_down - price_up) / (0.01 * price_base) AS duration,
    (price_down + price_up - 2 * price_base) / (0.000025 * price_base) AS convexity
FROM discounted GROUP BY pool_id
