-- The work that the list makes, per district and overall.
-- uses: triage_invitees
SELECT
    if(grouping(t.district) = 1, '(all)', coalesce(t.district, '(none)')) AS district,
    count(*) AS invitee_rows,
    count(DISTINCT id) AS people,
    count(*) FILTER (reason IN ('first_time', 'scored')) AS call_rows,
    count(*) FILTER (reason IN ('regular', 'refused')) AS sms_rows,
    count(*) FILTER (reason = 'unreachable') AS unreachable_rows,
    count(*) FILTER (reason IN ('no_history', 'no_address', 'unseen_district'))
        AS unprocessable_rows,
    (sms_rows + unreachable_rows) / nullif(invitee_rows, 0) AS saved_share
FROM triage_invitees t
GROUP BY ROLLUP (t.district)
