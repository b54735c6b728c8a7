-- The entries of people whom a call cannot reach.
-- uses: triage_invitees
SELECT row_seq, i.id, first_flag, full_name, phone, note, recent_state AS state
FROM invitees i
JOIN triage_invitees USING (row_seq)
WHERE reason = 'unreachable'
