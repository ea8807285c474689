WITH rolled AS (
    SELECT pool_id, count(*) AS n_loans, sum(balance) AS balance,
        weighted_avg(note_rate, balance) AS wac, weighted_avg(age, balance) AS wala,
        weighted_avg(coalesce(original_term, 360), balance) AS mean_term
    FROM pooled_loans GROUP BY pool_id
)
SELECT r.*, floor(wala + 1e-6)::BIGINT AS age,
    CASE WHEN p.pool_id IS NULL THEN 'not on tape'
         WHEN isfinite(p.balance) AND abs(p.balance - r.balance) <= 1e-3 * r.balance THEN 'agrees'
         ELSE 'differs' END AS tape_check
FROM rolled r LEFT JOIN pools p ON p.pool_id = r.pool_id
