-- People who are behind with their screenings and could be called, but are not on the list.
-- uses: person_profile, typed_exams, record_horizon, recent_call_state
SELECT
    id,
    district,
    exam_count,
    CAST(floor(((SELECT latest_year FROM record_horizon) - first_year - 1) / 2) AS INTEGER)
        AS threshold,
    last_year,
    state AS recent_state
FROM person_profile
JOIN (SELECT id, max(exam_year) AS last_year FROM typed_exams GROUP BY id) USING (id)
LEFT JOIN recent_call_state USING (id)
ANTI JOIN invitees USING (id)
WHERE district IS NOT NULL
    AND exam_count < threshold
    AND (state IS NULL OR state NOT IN (1, 5, 10, 12))
