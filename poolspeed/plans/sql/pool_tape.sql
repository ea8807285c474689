SELECT pool_id, tape.age, tape.original_term, tape.balance, tape.wac, tape.note_rate,
    (raw.original_term IS NULL)::INT + (raw.balance IS NULL)::INT + (raw.wac IS NULL)::INT
        + (raw.note_rate IS NULL)::INT AS n_defaulted,
    raw.book_id, raw.remarks
FROM tape JOIN pools raw USING (pool_id)
