WITH runs AS (
    SELECT DATE '2025-09-08' + 7 * week::INT AS run_date FROM range(4) weeks(week)
), known AS (
    SELECT run_date, u.*
    FROM runs JOIN distinct_updates u ON epoch_us(received_at) < epoch_us(run_date)
    QUALIFY row_number() OVER (
        PARTITION BY run_date, pool_id ORDER BY changed_at DESC, update_id DESC) = 1
), tapes AS (
    SELECT run_date, pool_id, update_id, age FROM known WHERE is_valid AND NOT is_deleted
    UNION ALL
    SELECT run_date, pool_id, NULL, age
    FROM (FROM runs, valid_pools) ANTI JOIN known USING (run_date, pool_id)
)
SELECT run_date, pool_id, update_id,
    avg(1 - pow(1 - 2e-3 * least(age + t + 1, 30), 1 / 12)) AS mean_smm
FROM tapes, range(12) months(t) GROUP BY ALL
