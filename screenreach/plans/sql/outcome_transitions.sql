-- Changes of answer between consecutive years, per area.
-- uses: yearly_answers
SELECT
    earlier.area,
    earlier.answer AS from_answer,
    later.answer AS to_answer,
    count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY earlier.area, earlier.answer) AS probability
FROM yearly_answers earlier
JOIN yearly_answers later ON later.id = earlier.id AND later.call_year = earlier.call_year + 1
GROUP BY earlier.area, earlier.answer, later.answer
