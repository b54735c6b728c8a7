-- Invited people whose newest exam had a finding and whom the rules keep off the call lists.
-- uses: triage_invitees, person_profile, typed_exams
SELECT DISTINCT id, t.district, latest_result, last_year, reason
FROM triage_invitees t
JOIN person_profile USING (id)
JOIN (SELECT id, max(exam_year) AS last_year FROM typed_exams GROUP BY id) USING (id)
WHERE latest_result > 0 AND reason NOT IN ('first_time', 'scored')
