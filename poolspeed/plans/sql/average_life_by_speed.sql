SELECT pool_id, variant AS psa, weighted_avg((t + 1) / 12, principal_with_balloon) AS average_life
FROM flows WHERE model = 'psa' AND variant <> 150
GROUP BY ALL
