WITH totals AS (
    SELECT scenario_id, servicer_id, pool_id, sum(prepaid ORDER BY t) AS prepaid_principal
    FROM flows
    WHERE model = 'scurve' AND variant = 0 AND t < 12
      AND scenario_id IN (SELECT scenario_id FROM rates WHERE finite_months >= 12)
    GROUP BY ALL
)
SELECT scenario_id, servicer_id,
    row_number() OVER (PARTITION BY scenario_id, servicer_id
        ORDER BY prepaid_principal DESC, pool_id)::INT AS place,
    pool_id, prepaid_principal
FROM totals QUALIFY place <= 10
