WITH seen AS (
    SELECT scenario_id,
        coalesce(list(t) FILTER (t BETWEEN 0 AND 359 AND isfinite(mortgage_rate)), []) AS months
    FROM rate_points GROUP BY scenario_id
)
SELECT scenario_id, len(months) AS n_points, len(list_distinct(months)) AS n_months,
    list_min([t FOR t IN range(360) IF NOT list_contains(months, t)]) AS first_missing_t,
    CASE WHEN n_months < 360 THEN 'short path' WHEN n_points > 360 THEN 'duplicate'
        ELSE 'ok' END AS status
FROM seen
