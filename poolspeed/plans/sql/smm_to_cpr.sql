SELECT quote_id, 1 - pow(1 - speed, 12) AS cpr,
    [1 - pow(1 - smm, 12) FOR smm IN speed_curve] AS cpr_curve
FROM tidy_quotes WHERE speed_unit = 'smm'
