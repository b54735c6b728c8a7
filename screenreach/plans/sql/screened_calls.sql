-- Every call: typed if it passes the four tests, else with the first test that it fails.
-- uses: backfill_call_area
WITH typed AS (
    SELECT
        b.row_seq,
        b.id,
        b.area,
        CASE WHEN contains(invite_items, '3') THEN 3 WHEN contains(invite_items, '4') THEN 4 END
            AS item,
        as_integer(year_text) AS call_year,
        CASE WHEN present(c.state) IS NULL THEN -1 ELSE as_integer(c.state) END AS state
    FROM (
        SELECT *, if(length(trace_time) > 5, left(trace_time, 3), trace_time) AS year_text
        FROM calls
    ) c
    JOIN backfill_call_area b ON b.row_seq = c.row_seq
),
judged AS (
    SELECT
        *,
        CASE
            WHEN state IS NULL THEN 'bad_state'
            WHEN item IS NULL THEN 'other_item'
            WHEN area IS NULL THEN 'no_area'
            WHEN call_year IS NULL OR call_year < 100 THEN 'bad_year'
        END AS reject_reason
    FROM typed
)
SELECT
    row_seq,
    id,
    if(reject_reason IS NULL, area, NULL) AS area,
    if(reject_reason IS NULL, item, NULL) AS item,
    if(reject_reason IS NULL, call_year, NULL) AS call_year,
    if(reject_reason IS NULL, state, NULL) AS state,
    reject_reason
FROM judged
