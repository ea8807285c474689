SELECT p.book_id, psa, year_no::INT AS year_no,
    sum(if(year_no = 0, p.balance, coalesce(closing, 0))) / sum(p.balance) AS outstanding_share
FROM (FROM live_pools, unnest([0, 50, 100, 200, 400, 1000]) ladder(psa), range(31) years(year_no)) p
LEFT JOIN (FROM flows WHERE model = 'psa') f
    ON f.pool_id = p.pool_id AND variant = psa AND t = 12 * year_no - 1
GROUP BY p.book_id, psa, year_no
