-- The entries marked as a first screening.
SELECT row_seq, id, first_flag, full_name, phone, note
FROM invitees
WHERE first_flag = 'V'
