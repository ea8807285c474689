-- The totals that sampled_runoff estimates.
SELECT scenario_id, count(*) AS n_loans, sum(repaid) AS runoff FROM (
    SELECT scenario_id, balance * (1 - product(pow(1 - least((age + t + 1) / 30, 1)
        * (0.05 + 0.40 / (1 + exp(-400 * (note_rate - rate - 0.0075)))), 1 / 12))) AS repaid
    FROM loans, rates
    WHERE balance > 0 AND isfinite(balance + note_rate) AND age BETWEEN 0 AND 4294967295
      AND note_rate BETWEEN 0 AND 1 AND t < 12 AND finite_months >= 12
    GROUP BY scenario_id, loan_id, balance)
GROUP BY scenario_id ORDER BY scenario_id
