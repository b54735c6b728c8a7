-- One outcome per person and year.
-- uses: clean_calls
SELECT
    id,
    call_year,
    max(state) AS state,
    max(item) AS item,
    arg_max(area, row_seq) AS area,
    count(*) AS call_count
FROM clean_calls
WHERE id IS NOT NULL
GROUP BY id, call_year
