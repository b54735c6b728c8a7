-- How many years after their own the exams and calls were delivered.
WITH events AS (
    SELECT 'exams' AS table_name, left(exam_date, 3) AS year_text, load_date FROM exams
    UNION ALL
    SELECT 'calls', if(length(trace_time) > 5, left(trace_time, 3), trace_time), load_date
    FROM calls
)
SELECT
    *,
    sum(row_count) OVER (PARTITION BY table_name, event_year ORDER BY years_late)
        / sum(row_count) OVER (PARTITION BY table_name, event_year) AS delivered_share,
    if(event_year IS NULL, 'implausible year', 'plausible') AS year_status
FROM (
    SELECT
        table_name,
        if(typed BETWEEN 80 AND 150, typed, NULL) AS event_year,
        CAST(year(load_date) - 1911 - event_year AS INTEGER) AS years_late,
        count(*) AS row_count
    FROM (SELECT *, as_integer(year_text) AS typed FROM events)
    WHERE load_date IS NOT NULL AND typed IS NOT NULL AND (table_name = 'exams' OR typed >= 100)
    GROUP BY ALL
)
