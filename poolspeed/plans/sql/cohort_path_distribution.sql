WITH cohorts AS (
    SELECT (25 * floor(wac * 400))::INT AS coupon_bp, least(age // 12, 3)::INT AS age_years,
        weighted_avg(wac, balance) AS mean_wac, weighted_avg(age, balance) AS mean_age
    FROM live_pools GROUP BY ALL
), standing AS (
    FROM rate_points WHERE t BETWEEN 0 AND 119 AND isfinite(mortgage_rate)
    QUALIFY row_number() OVER (
        PARTITION BY scenario_id, t ORDER BY published_at DESC, mortgage_rate DESC) = 1
), survivals AS (
    SELECT coupon_bp, age_years, scenario_id, product(pow(1 - least((mean_age + t + 1) / 30, 1)
        * (0.05 + 0.40 / (1 + exp(-400 * (mean_wac - mortgage_rate - 0.0075)))), 1 / 12))
        AS survival
    FROM cohorts, standing GROUP BY ALL HAVING count(*) = 120
), sorted AS (
    SELECT coupon_bp, age_years, count(*) AS n_paths, avg(survival) AS mean_survival,
        list(survival ORDER BY survival) AS ranked
    FROM survivals GROUP BY ALL
)
SELECT * EXCLUDE (ranked), ranked[ceil(n_paths * 5 / 100)::INT] AS p05,
    ranked[ceil(n_paths * 50 / 100)::INT] AS p50, ranked[ceil(n_paths * 95 / 100)::INT] AS p95
FROM sorted
