-- Each month's standing rates in order, whose quantiles rate_path_bands estimates.
SELECT t, list(rate ORDER BY rate) AS rates FROM (
    SELECT t, last(mortgage_rate ORDER BY published_at, mortgage_rate) AS rate
    FROM rate_points
    WHERE t BETWEEN 0 AND 359 AND mortgage_rate BETWEEN 0 AND 1 AND isfinite(mortgage_rate)
    GROUP BY scenario_id, t)
GROUP BY t ORDER BY t
