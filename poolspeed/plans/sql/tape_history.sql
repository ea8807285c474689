WITH entries AS (
    SELECT pool_id, update_id, changed_at, is_deleted, age, balance, wac FROM pool_updates
    QUALIFY row_number() OVER (PARTITION BY pool_id, changed_at ORDER BY update_id DESC) = 1
    UNION ALL
    SELECT pool_id, NULL, NULL, false, age, balance, wac FROM pools
), periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY pool_id ORDER BY changed_at NULLS FIRST) AS ended
    FROM entries
)
SELECT pool_id,
    row_number() OVER (PARTITION BY pool_id ORDER BY changed_at NULLS FIRST) AS version_no,
    update_id, changed_at AS valid_from, ended AS valid_to, age, balance, wac
FROM periods WHERE NOT is_deleted
