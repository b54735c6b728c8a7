-- Missing and invalid values per working column.
WITH working_columns AS (
    SELECT
        'exams' AS table_name,
        unnest(['id', 'age', 'address', 'exam_date', 'result']) AS column_name
    UNION ALL SELECT 'socio', unnest(['id', 'edu', 'eco'])
    UNION ALL SELECT 'calls', unnest(['id', 'area', 'invite_items', 'trace_time', 'state'])
    UNION ALL SELECT 'invitees', 'id'
),
cells (table_name, column_name, cell, valid) AS (
    SELECT 'exams', 'id', id, true FROM exams
    UNION ALL SELECT 'exams', 'age', age, as_integer(age) IS NOT NULL FROM exams
    UNION ALL SELECT 'exams', 'address', address,
        regexp_matches(address, '(?:台南市|臺南市)(.+區)') FROM exams
    UNION ALL SELECT 'exams', 'exam_date', exam_date, as_integer(year_text) IS NOT NULL
        FROM (SELECT *, left(exam_date, 3) AS year_text FROM exams)
    UNION ALL SELECT 'exams', 'result', result, as_integer(result) IS NOT NULL FROM exams
    UNION ALL SELECT 'socio', 'id', id, true FROM socio
    UNION ALL SELECT 'socio', 'edu', edu, as_integer(edu) IN (-1, 1, 2, 3, 4, 5, 6, 7) FROM socio
    UNION ALL SELECT 'socio', 'eco', eco, as_integer(eco) BETWEEN -1 AND 3 FROM socio
    UNION ALL SELECT 'calls', 'id', id, true FROM calls
    UNION ALL SELECT 'calls', 'area', area, true FROM calls
    UNION ALL SELECT 'calls', 'invite_items', invite_items, regexp_matches(invite_items, '[34]')
        FROM calls
    UNION ALL SELECT 'calls', 'trace_time', trace_time, as_integer(year_text) >= 100
        FROM (
            SELECT *, if(length(trace_time) > 5, left(trace_time, 3), trace_time) AS year_text
            FROM calls
        )
    UNION ALL SELECT 'calls', 'state', state, as_integer(state) BETWEEN 1 AND 12 FROM calls
    UNION ALL SELECT 'invitees', 'id', id, true FROM invitees
)
SELECT
    table_name,
    column_name,
    count(missing) AS total_rows,
    count(*) FILTER (missing) AS missing_rows,
    count(*) FILTER (NOT missing AND valid IS NOT TRUE) AS invalid_rows
FROM working_columns
LEFT JOIN (SELECT *, present(cell) IS NULL AS missing FROM cells) USING (table_name, column_name)
GROUP BY table_name, column_name
