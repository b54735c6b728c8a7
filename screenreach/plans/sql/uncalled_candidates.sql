-- The candidates for scoring without a recent call.
-- uses: triage_invitees, prepare_call_years
SELECT
    id, district, reason,
    max(call_year) AS last_call_year,
    arg_max(state, call_year) AS last_state
FROM triage_invitees
LEFT JOIN prepare_call_years USING (id)
WHERE reason IN ('scored', 'unseen_district') AND recent_state IS NULL
GROUP BY id, district, reason
