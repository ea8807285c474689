WITH totals AS (
    SELECT book_id, scenario_id, probability, sum(prepaid ORDER BY pool_id, t) AS total
    FROM flows JOIN rates USING (scenario_id, t)
    WHERE model = 'scurve' AND variant = 0 AND t < 12
      AND finite_months >= 12 AND probability > 0 AND probability <= 1 AND isfinite(probability)
    GROUP BY ALL
)
SELECT book_id, weighted_avg(total, probability) AS expected_prepaid, min(total) AS min_prepaid,
    max(total) AS max_prepaid,
    first(scenario_id ORDER BY total DESC, scenario_id) AS fastest_scenario_id
FROM totals GROUP BY book_id
