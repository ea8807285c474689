SELECT book_id, scenario_id, sum(interest * discount) AS interest_value,
    sum(principal_with_balloon * discount) AS principal_value,
    100 * (interest_value + principal_value) / sum(opening) FILTER (t = 0) AS model_price
FROM flows
WHERE model = 'scurve' AND variant = 0
  AND scenario_id IN (SELECT scenario_id FROM rates WHERE sane_months >= 360)
GROUP BY book_id, scenario_id
