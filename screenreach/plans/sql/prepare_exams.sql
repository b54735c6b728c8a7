-- Every typed visit with the person's current background codes.
-- uses: typed_exams, latest_socio
SELECT e.*, coalesce(s.edu, -1) AS edu, coalesce(s.eco, -1) AS eco
FROM typed_exams e
LEFT JOIN latest_socio s ON s.id = e.id
