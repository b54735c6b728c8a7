-- The candidates for scoring per district.
-- uses: triage_invitees
SELECT
    district,
    bool_and(reason = 'scored') AS seen,
    count(*) AS invitee_rows,
    count(DISTINCT id) AS people
FROM triage_invitees
WHERE reason IN ('scored', 'unseen_district')
GROUP BY district
