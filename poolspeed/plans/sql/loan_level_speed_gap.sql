WITH projected AS (
    SELECT pool_id, true AS is_loan, age, note_rate AS wac, balance FROM pooled_loans
    UNION ALL
    SELECT pool_id, false, weighted_avg(age, balance), weighted_avg(note_rate, balance), 1
    FROM pooled_loans GROUP BY pool_id
), speeds AS (
    SELECT *, 1 - pow(1 - least((age + t + 1) / 30, 1)
        * (0.05 + 0.40 / (1 + exp(-400 * (wac - rate - 0.0075)))), 1 / 12) AS smm
    FROM projected, rates WHERE finite_months >= 12 AND t < 12
)
SELECT pool_id, scenario_id, weighted_avg(smm, if(is_loan, balance, 0)) AS loan_smm,
    avg(smm) FILTER (NOT is_loan) AS pool_smm, loan_smm / pool_smm AS ratio
FROM speeds GROUP BY pool_id, scenario_id
