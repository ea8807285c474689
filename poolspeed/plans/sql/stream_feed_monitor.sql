SELECT to_timestamp(floor(epoch_us(changed_at) / 3600e6) * 3600) AS hour_start,
    count(*) AS n_updates, count(*) FILTER (is_deleted) AS n_deletes,
    count(*) FILTER (NOT is_deleted AND NOT is_valid) AS n_invalid,
    count(*) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 3600e6) AS n_late
FROM distinct_updates GROUP BY hour_start
