-- uses: indicator_entries
SELECT *, CASE WHEN indicator_id IN ('BRW11', 'SLR42') THEN 'Payment' ELSE 'MI' END AS indicator_use
FROM indicator_entries
