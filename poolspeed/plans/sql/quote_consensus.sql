WITH converted AS (
    SELECT q.*, CASE
        WHEN speed_unit = 'cpr' AND speed BETWEEN 0 AND 1 THEN speed
        WHEN speed_unit = 'smm' AND speed BETWEEN 0 AND 1 THEN 1 - pow(1 - speed, 12)
        WHEN speed_unit = 'psa' AND speed >= 0 AND age BETWEEN 0 AND 4294967295
            THEN least(speed * 2e-3 * least(age + 1, 30), 1) END AS cpr
    FROM tidy_quotes q LEFT JOIN pools USING (pool_id)
    WHERE isfinite(speed)
), last_quotes AS (
    FROM converted WHERE cpr IS NOT NULL AND dealer <> ''
    QUALIFY row_number() OVER (
        PARTITION BY pool_id, dealer ORDER BY quoted_at DESC, quote_id DESC) = 1
)
SELECT pool_id, count(*) AS n_dealers, median(cpr) AS median_cpr, min(cpr) AS min_cpr,
    max(cpr) AS max_cpr
FROM last_quotes GROUP BY pool_id
