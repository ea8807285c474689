SELECT request_id, status,
    CASE status WHEN 'ok' THEN 0 WHEN 'null argument' THEN 1 WHEN 'invalid argument' THEN 2
        WHEN 'unsupported operation' THEN 4 WHEN 'short path' THEN 7 END AS status_code,
    n_pools
FROM checked_requests
