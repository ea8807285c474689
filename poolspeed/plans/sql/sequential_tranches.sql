WITH monthly AS (
    SELECT book_id, scenario_id, t, sum(interest) AS coupon, sum(opening) AS owed,
        sum(principal_with_balloon) AS repaid
    FROM flows
    WHERE model = 'scurve' AND variant = 0
      AND scenario_id IN (SELECT scenario_id FROM rates WHERE finite_months >= 360)
    GROUP BY ALL
), running AS (
    SELECT *, first(owed) OVER path AS face, sum(repaid) OVER path AS repaid_so_far
    FROM monthly
    WINDOW path AS (PARTITION BY book_id, scenario_id ORDER BY t)
), waterfall AS (
    SELECT *, share * face AS size,
        least(greatest(repaid_so_far - repaid - ahead * face, 0), size) AS received_before,
        least(greatest(repaid_so_far - ahead * face, 0), size) AS received
    FROM running, (VALUES ('A', 0.5, 0), ('B', 0.3, 0.5), ('C', 0.2, 0.8)) c(tranche, share, ahead)
)
SELECT book_id, scenario_id, tranche, max(size) AS start_balance,
    sum(coupon * (size - received_before) / owed) FILTER (owed > 0) AS interest,
    sum((t + 1) / 12 * (received - received_before)) / max(size) AS average_life
FROM waterfall GROUP BY ALL
