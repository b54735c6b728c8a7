-- The usable calls of this programme.
-- uses: screened_calls
SELECT row_seq, id, area, item, call_year, state
FROM screened_calls
WHERE reject_reason IS NULL
