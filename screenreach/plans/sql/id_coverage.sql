-- The number of people in each combination of the four inputs.
SELECT
    coalesce(id IN (SELECT id FROM exams), false) AS in_exams,
    coalesce(id IN (SELECT id FROM socio), false) AS in_socio,
    coalesce(id IN (SELECT id FROM calls), false) AS in_calls,
    coalesce(id IN (SELECT id FROM invitees), false) AS in_invitees,
    count(*) AS people
FROM (
    SELECT id FROM exams UNION SELECT id FROM socio
    UNION SELECT id FROM calls UNION SELECT id FROM invitees
)
WHERE present(id) IS NOT NULL
GROUP BY 1, 2, 3, 4
