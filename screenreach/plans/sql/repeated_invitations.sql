-- People with more than one entry on the invitation list.
SELECT
    id,
    count(*) AS entries,
    count(DISTINCT present(phone)) AS phones,
    count(*) FILTER (first_flag = 'V') NOT IN (0, count(*)) AS mixed_marks
FROM invitees
WHERE present(id) IS NOT NULL
GROUP BY id
HAVING count(*) > 1
