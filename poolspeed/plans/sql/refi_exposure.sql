WITH ladder AS (
    SELECT *, floor(wac * 10000 + 0.5) - level >= 75 AS in_the_money
    FROM live_pools, range(300, 801, 25) levels(level)
)
SELECT book_id, level::INT AS rate_bp, count(*) FILTER (in_the_money) AS n_pools,
    sum(if(in_the_money, ladder.balance, 0)) AS balance,
    sum(if(in_the_money, ladder.balance, 0)) / sum(ladder.balance) AS balance_share
FROM ladder GROUP BY book_id, level
