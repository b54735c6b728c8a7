-- The profile of everyone invited to a repeat screening.
-- uses: person_profile, record_horizon
SELECT
    id,
    age,
    coalesce(exam_count, 0) AS exam_count,
    latest_result,
    district,
    edu,
    eco,
    latest_year - first_year AS span,
    CAST(floor((span - 1) / 2) AS INTEGER) AS threshold
FROM (
    SELECT DISTINCT id, (SELECT latest_year FROM record_horizon) AS latest_year
    FROM invitees
    WHERE present(id) IS NOT NULL AND first_flag IS DISTINCT FROM 'V'
)
LEFT JOIN person_profile USING (id)
