-- Called person-years with the person's profile and their fate in training.
-- uses: prepare_call_years, person_profile
SELECT
    id,
    call_year,
    state,
    item,
    age,
    exam_count,
    latest_result,
    district,
    edu,
    eco,
    call_year - first_year AS span,
    CAST(floor((span - 1) / 2) AS INTEGER) AS threshold,
    CASE
        WHEN item = 4 THEN 'first_invite'
        WHEN exam_count >= threshold THEN 'regular'
        WHEN state IN (1, 10, 12) THEN 'unreachable'
        WHEN state = 5 THEN 'refused'
        WHEN state NOT IN (2, 3, 4, 6, 7, 8, 9, 11) THEN 'unlabelled'
        ELSE 'kept'
    END AS outcome
FROM prepare_call_years
JOIN person_profile USING (id)
WHERE first_year IS NOT NULL
