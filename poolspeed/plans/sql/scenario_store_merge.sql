WITH standing AS (
    SELECT *, dense_rank() OVER (PARTITION BY scenario_id ORDER BY t) - 1 AS months_before
    FROM rate_points WHERE t >= 0 AND isfinite(mortgage_rate)
    QUALIFY row_number() OVER (
        PARTITION BY scenario_id, t ORDER BY published_at DESC, mortgage_rate DESC) = 1
), unbroken AS (
    SELECT scenario_id, list(mortgage_rate ORDER BY t) AS path
    FROM standing WHERE t = months_before GROUP BY scenario_id
)
SELECT scenario_id, coalesce(len(path), 0) AS n_months, coalesce(path, []) AS mortgage_rate
FROM (SELECT DISTINCT scenario_id FROM rate_points) LEFT JOIN unbroken USING (scenario_id)
