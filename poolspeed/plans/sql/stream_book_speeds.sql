SELECT book_id, count(*) AS n_pools, sum(p.balance) AS balance,
    weighted_avg(1 - pow(1 - 2e-3 * least(age + 1, 30), 1 / 12), p.balance) AS smm,
    1 - pow(1 - smm, 12) AS cpr
FROM valid_updated_pools p
WHERE age < coalesce(original_term, 360) AND p.balance > 0 AND isfinite(p.balance)
  AND coalesce(wac, 0) BETWEEN 0 AND 1 AND isfinite(coalesce(wac, 0))
GROUP BY book_id
