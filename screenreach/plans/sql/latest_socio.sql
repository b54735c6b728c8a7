-- The codes of each person's last statement.
SELECT id, coalesce(as_integer(edu), -1) AS edu, coalesce(as_integer(eco), -1) AS eco
FROM socio
WHERE present(id) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_seq DESC) = 1
