-- People marked for a first screening who have an exam, and their verdict without the mark.
-- uses: triage_invitees, person_profile, district_vocabulary
SELECT *, reason IN ('regular', 'refused', 'unreachable') AS call_saved
FROM (
    SELECT
        id,
        count(*) AS marked_entries,
        t.exam_count,
        first_year,
        min(CASE
            WHEN first_year IS NULL THEN 'no_history'
            WHEN t.district IS NULL THEN 'no_address'
            WHEN t.exam_count >= threshold THEN 'regular'
            WHEN recent_state IN (1, 10, 12) THEN 'unreachable'
            WHEN recent_state = 5 THEN 'refused'
            WHEN t.district IN (SELECT district FROM district_vocabulary) THEN 'scored'
            ELSE 'unseen_district'
        END) AS reason
    FROM triage_invitees t
    JOIN person_profile USING (id)
    WHERE t.reason = 'first_time'
    GROUP BY id, t.exam_count, first_year
)
