-- Invited regulars who fall below the threshold next year.
-- uses: person_profile, typed_exams, triage_invitees, record_horizon
SELECT
    id, district, first_year, last_year, exam_count,
    CAST(first_year + 2 * exam_count + 3 AS INTEGER) AS lapse_year
FROM person_profile
JOIN (SELECT id, max(exam_year) AS last_year FROM typed_exams GROUP BY id) USING (id)
WHERE id IN (SELECT id FROM triage_invitees WHERE reason = 'regular')
    AND lapse_year = (SELECT latest_year + 1 FROM record_horizon)
