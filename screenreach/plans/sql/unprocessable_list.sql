-- The entries that the model cannot score.
-- uses: triage_invitees
SELECT row_seq, i.id, first_flag, full_name, phone, note, reason
FROM invitees i
JOIN triage_invitees USING (row_seq)
WHERE reason IN ('no_history', 'no_address', 'unseen_district')
