WITH discounted AS (
    SELECT *, (interest + principal_with_balloon) / pow(1 + yield_bp / 120000, t + 1) AS worth
    FROM flows, unnest([400, 500, 600, 700]) ladder(yield_bp)
    WHERE model = 'psa' AND variant = 150
)
SELECT pool_id, yield_bp, 100 * sum(worth / balance) AS model_price,
    weighted_avg((t + 1) / 12, worth) AS duration
FROM discounted GROUP BY ALL
