SELECT session_id, child_id, branch_id, book_key, notes, checked_out_at, is_auto_checkout, partition_dt
FROM fsb_dedup
