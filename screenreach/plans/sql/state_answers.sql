-- The answer that each known call state stands for; any other state is unknown.
SELECT 'receptive' AS answer, unnest([2, 3, 8, 9, 11]) AS state
UNION ALL SELECT 'unreceptive', unnest([4, 6, 7])
UNION ALL SELECT 'refused', 5
UNION ALL SELECT 'unreachable', unnest([1, 10, 12])
