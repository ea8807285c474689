SELECT scenario_id, t, rate AS mortgage_rate, n_months FROM delivered_rates
