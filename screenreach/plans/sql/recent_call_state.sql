-- Each person's highest state within the look-back.
-- uses: prepare_call_years, record_horizon
SELECT id, max(state) AS state
FROM prepare_call_years
WHERE coalesce(call_year >= (SELECT recent_from FROM record_horizon), true)
GROUP BY id
