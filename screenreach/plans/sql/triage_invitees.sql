-- The first rule that settles each list entry.
-- uses: person_profile, record_horizon, recent_call_state, district_vocabulary
SELECT
    i.row_seq,
    present(i.id) AS id,
    p.district,
    p.exam_count,
    CAST(floor((i.latest_year - p.first_year - 1) / 2) AS INTEGER) AS threshold,
    r.state AS recent_state,
    CASE
        WHEN i.first_flag = 'V' THEN 'first_time'
        WHEN p.first_year IS NULL THEN 'no_history'
        WHEN p.district IS NULL THEN 'no_address'
        WHEN p.exam_count >= threshold THEN 'regular'
        WHEN r.state IN (1, 10, 12) THEN 'unreachable'
        WHEN r.state = 5 THEN 'refused'
        WHEN v.district IS NULL THEN 'unseen_district'
        ELSE 'scored'
    END AS reason
FROM (SELECT *, (SELECT latest_year FROM record_horizon) AS latest_year FROM invitees) i
LEFT JOIN person_profile p ON p.id = i.id
LEFT JOIN recent_call_state r ON r.id = i.id
LEFT JOIN district_vocabulary v ON v.district = p.district
