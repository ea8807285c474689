SELECT pool_id, report_month, report_id, servicer_id, smm, 1 - pow(1 - smm, 12) AS cpr,
    if(age >= 0, cpr / (2e-3 * least(age + 1, 30)), NULL) AS psa_speed
FROM kept_reports
