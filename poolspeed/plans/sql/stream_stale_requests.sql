SELECT DISTINCT request_id, update_id, book_id, pool_id, received_at
FROM run_requests JOIN pool_updates USING (book_id)
WHERE changed_at <= requested_at AND requested_at < received_at
  AND epoch_us(received_at) - epoch_us(requested_at) <= 168 * 3600e6
