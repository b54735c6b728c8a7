-- The calls that cleaning drops, unchanged, with the reason.
-- uses: screened_calls
SELECT c.row_seq, c.id, c.area, c.invite_items, c.trace_time, c.state, s.reject_reason
FROM calls c
JOIN screened_calls s ON s.row_seq = c.row_seq
WHERE s.reject_reason IS NOT NULL
