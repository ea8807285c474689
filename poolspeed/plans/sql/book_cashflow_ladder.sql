SELECT book_id, t, sum(interest) AS interest, sum(scheduled) AS scheduled_principal,
    sum(prepaid) AS prepaid_principal
FROM flows, (SELECT min(scenario_id) AS base_id FROM rates WHERE finite_months >= 360)
WHERE model = 'assigned' AND coalesce(scenario_id, base_id) = base_id
GROUP BY book_id, t
