-- uses: mapped_rows, old_facts
WITH old_side AS (
    SELECT org_code, ach_date, ind_code, measure, max(value) AS old_value FROM old_facts
    WHERE org_code IS NOT NULL AND ind_code IS NOT NULL AND measure IS NOT NULL GROUP BY ALL
), new_side AS (
    SELECT org_code, day AS ach_date, ind_code, measure, max(value) AS new_value FROM mapped_rows
    WHERE org_code IS NOT NULL AND ind_code IS NOT NULL AND measure IS NOT NULL AND value IS NOT NULL
        AND day IS NOT NULL AND last_submission = 'Y'
    GROUP BY ALL
)
SELECT *, CASE WHEN new_value IS NULL THEN 'only_old' WHEN old_value IS NULL THEN 'only_new' ELSE 'differs' END AS status
FROM (FROM old_side FULL JOIN new_side USING (org_code, ach_date, ind_code, measure))
SEMI JOIN (SELECT org_code, ach_date FROM old_side INTERSECT SELECT org_code, ach_date FROM new_side)
    USING (org_code, ach_date)
WHERE old_value IS DISTINCT FROM new_value
