SELECT quote_id, 1 - pow(1 - speed, 1 / 12) AS smm,
    [1 - pow(1 - cpr, 1 / 12) FOR cpr IN speed_curve] AS smm_curve
FROM tidy_quotes WHERE speed_unit = 'cpr'
