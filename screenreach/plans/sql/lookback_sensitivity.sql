-- The triage under each look-back of one to eight years.
-- uses: triage_invitees, prepare_call_years, record_horizon, district_vocabulary
WITH lookbacks AS (
    SELECT n, CASE WHEN log_years >= n THEN latest_year - n + 1 END AS recent_from
    FROM (SELECT log_years, latest_year, unnest(range(1, 9)) AS n FROM record_horizon)
),
states AS (
    SELECT n, id, max(state) AS state
    FROM (SELECT *, unnest(range(1, 9)) AS n FROM prepare_call_years)
    JOIN lookbacks USING (n)
    WHERE coalesce(call_year >= recent_from, true)
    GROUP BY n, id
),
redone AS (
    SELECT
        n,
        t.reason AS usual,
        CASE
            WHEN t.reason IN ('first_time', 'no_history', 'no_address', 'regular') THEN t.reason
            WHEN state IN (1, 10, 12) THEN 'unreachable'
            WHEN state = 5 THEN 'refused'
            WHEN district IN (SELECT district FROM district_vocabulary) THEN 'scored'
            ELSE 'unseen_district'
        END AS reason
    FROM (SELECT *, unnest(range(1, 9)) AS n FROM triage_invitees) t
    LEFT JOIN states USING (n, id)
)
SELECT
    CAST(n AS INTEGER) AS lookback_years,
    reason,
    count(*) AS invitee_rows,
    count(*) FILTER (reason <> usual) AS changed_rows
FROM redone
GROUP BY n, reason
