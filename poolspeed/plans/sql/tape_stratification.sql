WITH strata AS (
    SELECT original_term AS term, (50 * floor(wac * 200))::INT AS coupon, (age >= 29)::INT AS old,
        count(*) AS n_pools, sum(balance) AS total, weighted_avg(wac, balance) AS mean_wac,
        weighted_avg(age, balance) AS wala,
        weighted_avg(1 - pow(1 - 2e-3 * least(age + 1, 30), 1 / 12), balance) AS smm
    FROM live_pools GROUP BY CUBE (term, coupon, old)
)
SELECT coalesce(term, -1) AS original_term, coalesce(coupon, -1) AS coupon_bp,
    coalesce(old, -1) AS seasoned, n_pools, total AS balance, mean_wac AS wac, wala, smm,
    1 - pow(1 - smm, 12) AS cpr
FROM strata WHERE n_pools > 0
