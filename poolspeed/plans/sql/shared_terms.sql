-- Definitions that the other statements in this folder build on. Each goes by the letter of the
-- rules, one row per month, and shares no shortcut with the Spark jobs that it is compared with.
-- Ranges are paired with isfinite() because Parquet statistics leave NaN out, and DuckDB drops a
-- bound that the statistics seem to guarantee.
WITH tape AS NOT MATERIALIZED (
    SELECT * REPLACE (
        coalesce(original_term, 360) AS original_term, coalesce(balance, 0) AS balance,
        coalesce(wac, 0) AS wac, coalesce(note_rate, 0) AS note_rate)
    FROM pools
), valid_pools AS NOT MATERIALIZED (
    FROM tape WHERE age BETWEEN 0 AND 4294967295 AND original_term BETWEEN 0 AND 4294967295
), rated_pools AS NOT MATERIALIZED (
    FROM valid_pools WHERE isfinite(wac)
), live_pools AS NOT MATERIALIZED (
    FROM valid_pools
    WHERE age < original_term AND balance > 0 AND isfinite(balance)
      AND wac BETWEEN 0 AND 1 AND isfinite(wac)

), distinct_updates AS NOT MATERIALIZED (
    SELECT DISTINCT *, coalesce(age BETWEEN 0 AND 4294967295
        AND coalesce(original_term, 360) BETWEEN 0 AND 4294967295, false) AS is_valid
    FROM pool_updates
), last_updates AS NOT MATERIALIZED (
    FROM distinct_updates
    QUALIFY row_number() OVER (PARTITION BY pool_id ORDER BY changed_at DESC, update_id DESC) = 1
), updated_tape AS NOT MATERIALIZED (
    SELECT pool_id, book_id, age, original_term, balance, wac, note_rate, update_id
    FROM last_updates WHERE NOT is_deleted
    UNION ALL
    SELECT pool_id, book_id, age, original_term, balance, wac, note_rate, NULL
    FROM pools ANTI JOIN pool_updates USING (pool_id)
), valid_updated_pools AS NOT MATERIALIZED (
    FROM updated_tape
    WHERE age BETWEEN 0 AND 4294967295 AND coalesce(original_term, 360) BETWEEN 0 AND 4294967295

), valid_configs AS NOT MATERIALIZED (
    SELECT * REPLACE (coalesce(model_version, 0) AS model_version)
    FROM model_configs
    WHERE model_type = 'CONST_CPR' AND param BETWEEN 0 AND 1 AND isfinite(param)
       OR model_type = 'PSA' AND param >= 0 AND NOT isnan(param)
       OR model_type = 'REFI_SCURVE' AND 0 <= scurve_floor AND scurve_floor <= scurve_ceiling
          AND scurve_ceiling <= 1 AND isfinite(scurve_midpoint) AND isfinite(scurve_steepness)
          AND isfinite(scurve_ceiling) AND isfinite(scurve_seasoning_months)

), delivered_rates AS NOT MATERIALIZED (
    SELECT scenario_id, probability, unnest(range(len(mortgage_rate))) AS t,
        unnest(mortgage_rate) AS rate, len(mortgage_rate) AS n_months
    FROM scenarios
), rates AS NOT MATERIALIZED (
    -- With how long the path stays finite, and how long it stays within [0, 1].
    SELECT *,
        min(if(isfinite(rate), n_months, t)) OVER (PARTITION BY scenario_id) AS finite_months,
        min(if(isfinite(rate) AND rate BETWEEN 0 AND 1, n_months, t))
            OVER (PARTITION BY scenario_id) AS sane_months
    FROM delivered_rates

), psa_speeds AS NOT MATERIALIZED (
    SELECT pool_id, psa, t, age + t + 1 AS loan_month,
        psa / 100 * 2e-3 * least(loan_month, 30) AS cpr, 1 - pow(1 - cpr, 1 / 12) AS smm
    FROM valid_pools, unnest([0, 50, 100, 150, 200, 400, 1000]) ladder(psa), range(360) months(t)
), scurve_speeds AS NOT MATERIALIZED (
    SELECT pool_id, rates.*, shift_bp, rate + shift_bp / 10000 AS shifted_rate,
        least((age + t + 1) / 30, 1)
            * (0.05 + 0.40 / (1 + exp(-400 * (wac - shifted_rate - 0.0075)))) AS cpr,
        1 - pow(1 - cpr, 1 / 12) AS smm
    FROM rated_pools, rates, unnest([0, -50, 50]) shifts(shift_bp)
    WHERE t < 360
), behavioral_parts AS NOT MATERIALIZED (
    SELECT pool_id, rates.*,
        least((age + t + 1) / 30, 1) * if((t + 8) % 12 + 1 BETWEEN 5 AND 8, 1.2, 0.9) AS season,
        1 / (1 + exp(-400 * (wac - rate - 0.0075))) AS response,
        exp(-5 * coalesce(sum(greatest(wac - rate, 0)) OVER (PARTITION BY pool_id, scenario_id
            ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS burnout
    FROM rated_pools, rates
    WHERE t < least(finite_months, 360)
), behavioral_speeds AS NOT MATERIALIZED (
    SELECT *, season * (0.05 + 0.40 * response * burnout) AS cpr, 1 - pow(1 - cpr, 1 / 12) AS smm
    FROM behavioral_parts
), config_speeds AS NOT MATERIALIZED (
    -- Every valid configuration on every pool; S-curves once per scenario, the others without one.
    SELECT *, 1 - pow(1 - cpr, 1 / 12) AS smm
    FROM (
        SELECT pool_id, book_id, p.config_id AS assigned_id, c.config_id, model_version,
            NULL::BIGINT AS scenario_id, t,
            if(model_type = 'PSA', least(param * 2e-3 * least(age + t + 1, 30), 1), param) AS cpr
        FROM valid_pools p, valid_configs c, range(360) months(t)
        WHERE model_type <> 'REFI_SCURVE'
        UNION ALL
        SELECT pool_id, book_id, p.config_id, c.config_id, model_version, scenario_id, t,
            least((age + t + 1) / greatest(scurve_seasoning_months, 1), 1)
                * (scurve_floor + (scurve_ceiling - scurve_floor)
                    / (1 + exp(-scurve_steepness * (wac - rate - scurve_midpoint))))
        FROM rated_pools p, valid_configs c, rates
        WHERE model_type = 'REFI_SCURVE' AND t < least(finite_months, 360))

), paths AS NOT MATERIALIZED (
    -- The speed paths that cash flows are derived from. A variant is a PSA speed or a rate shift.
    SELECT 'psa' AS model, pool_id, psa AS variant, NULL AS scenario_id, t, smm, NULL AS rate
    FROM psa_speeds
    UNION ALL
    SELECT 'scurve', pool_id, shift_bp, scenario_id, t, smm, shifted_rate FROM scurve_speeds
    UNION ALL
    SELECT 'behavioral', pool_id, 0, scenario_id, t, smm, rate FROM behavioral_speeds
    UNION ALL
    SELECT 'assigned', pool_id, 0, scenario_id, t, smm, NULL
    FROM config_speeds WHERE config_id = assigned_id
), instalments AS NOT MATERIALIZED (
    SELECT *, original_term - age - t AS months_left,
        if(wac = 0 OR months_left = 1, 1 / months_left,
            wac / 12 / (pow(1 + wac / 12, months_left) - 1)) AS due_share
    FROM paths JOIN live_pools USING (pool_id)
    WHERE months_left > 0
), openings AS NOT MATERIALIZED (
    SELECT *, 1 / product(1 + rate / 12) OVER path AS discount,
        balance * coalesce(product((1 - due_share) * (1 - smm))
            OVER (path ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS opening
    FROM instalments
    WINDOW path AS (PARTITION BY model, variant, scenario_id, pool_id ORDER BY t)
), flows AS NOT MATERIALIZED (
    SELECT *, opening * wac / 12 AS interest, opening * due_share AS scheduled,
        smm * (opening - scheduled) AS prepaid, opening - scheduled - prepaid AS closing,
        if(t = 359, opening, scheduled + prepaid) AS principal_with_balloon
    FROM openings

), pooled_loans AS NOT MATERIALIZED (
    FROM loans
    WHERE pool_id IS NOT NULL AND balance > 0 AND isfinite(balance)
      AND age BETWEEN 0 AND 4294967295 AND note_rate BETWEEN 0 AND 1 AND isfinite(note_rate)

), standing_reports AS NOT MATERIALIZED (
    SELECT *, year(report_month) * 12 + month(report_month) AS month_no
    FROM remittances
    QUALIFY row_number() OVER (PARTITION BY pool_id, report_month ORDER BY report_id DESC) = 1
), kept_reports AS NOT MATERIALIZED (
    SELECT *, begin_balance - scheduled_principal AS exposure,
        prepaid_principal::DOUBLE / exposure::DOUBLE AS smm
    FROM standing_reports
    WHERE exposure > 0 AND prepaid_principal BETWEEN 0 AND exposure
), rated_reports AS NOT MATERIALIZED (
    SELECT *, wac - mortgage_rate AS incentive
    FROM kept_reports JOIN market_rates USING (report_month)
    WHERE age >= 0 AND wac BETWEEN 0 AND 1 AND mortgage_rate BETWEEN 0 AND 1 AND isfinite(incentive)

), tidy_quotes AS NOT MATERIALIZED (
    SELECT * REPLACE (
        lower(trim(dealer, ' ')) AS dealer, lower(trim(speed_unit, ' ')) AS speed_unit)
    FROM speed_quotes

), checked_requests AS NOT MATERIALIZED (
    SELECT r.*, (SELECT count(*) FROM rated_pools p WHERE p.book_id = r.book_id) AS n_pools,
        CASE WHEN r.book_id IS NULL OR known.config_id IS NULL THEN 'null argument'
             WHEN c.config_id IS NULL OR coalesce(horizon, 0) < 1
                 OR NOT EXISTS (FROM rated_pools p WHERE p.book_id = r.book_id)
                 THEN 'invalid argument'
             WHEN c.model_type <> 'REFI_SCURVE' THEN 'ok'
             WHEN s.scenario_id IS NULL THEN 'unsupported operation'
             WHEN EXISTS (FROM rates WHERE scenario_id = r.scenario_id AND finite_months >= horizon)
                 THEN 'ok'
             ELSE 'short path' END AS status
    FROM (SELECT DISTINCT * FROM run_requests) r
    LEFT JOIN model_configs known ON known.config_id = r.config_id
    LEFT JOIN valid_configs c ON c.config_id = r.config_id
    LEFT JOIN scenarios s ON s.scenario_id = r.scenario_id
)
