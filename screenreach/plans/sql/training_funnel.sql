-- Where each year's person-years end up.
-- uses: prepare_call_years, training_profile, training_set
SELECT
    call_year,
    count(*) AS person_years,
    count(*) FILTER (outcome IS NULL) AS no_history,
    count(*) FILTER (outcome = 'first_invite') AS first_invite,
    count(*) FILTER (outcome = 'regular') AS regular,
    count(*) FILTER (outcome = 'unreachable') AS unreachable,
    count(*) FILTER (outcome = 'refused') AS refused,
    count(*) FILTER (outcome = 'unlabelled') AS unlabelled,
    count(*) FILTER (label = 0) AS label_0,
    count(*) FILTER (label = 1) AS label_1
FROM prepare_call_years
LEFT JOIN training_profile USING (id, call_year)
LEFT JOIN training_set USING (id, call_year)
GROUP BY call_year
