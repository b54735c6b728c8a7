-- Invitees without an exam whose trimmed, upper-case id has one.
SELECT i.id, e.id AS likely_id, entries, count(*) AS exam_count
FROM (
    SELECT id, count(*) AS entries
    FROM invitees
    WHERE present(id) IS NOT NULL AND first_flag IS DISTINCT FROM 'V'
    GROUP BY id
) i
JOIN exams e ON present(e.id) = upper(trim(i.id, ' '))
WHERE NOT EXISTS (SELECT 1 FROM exams own WHERE own.id = i.id)
GROUP BY i.id, e.id, entries
