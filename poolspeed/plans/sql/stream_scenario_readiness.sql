WITH months AS (
    SELECT scenario_id, t,
        min(published_at) FILTER (t BETWEEN 0 AND 359 AND isfinite(mortgage_rate)) AS first_usable
    FROM rate_points GROUP BY scenario_id, t
)
SELECT scenario_id, count(first_usable) AS n_months,
    if(n_months = 360, 'ok', 'short path') AS status,
    if(n_months = 360, max(first_usable), NULL) AS ready_at
FROM months GROUP BY scenario_id
