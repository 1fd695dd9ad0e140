-- uses: mapped_rows, metadata
WITH supplied AS (
    SELECT DISTINCT org_code, day, ind_code, measure, true AS present FROM mapped_rows
    WHERE org_code IS NOT NULL AND value IS NOT NULL AND last_submission = 'Y' AND day IS NOT NULL
), expected AS (
    SELECT DISTINCT day, ind_code, measure FROM supplied JOIN metadata ON ind_code = indicator_id AND measure = code
)
SELECT org_code, day AS ach_date, ind_code, count(*) AS expected_count,
    count(*) FILTER (present IS NULL) AS missing_count,
    string_agg(measure, ',' ORDER BY measure) FILTER (present IS NULL) AS missing_measures
FROM (SELECT DISTINCT org_code, day FROM supplied) JOIN expected USING (day)
LEFT JOIN supplied USING (org_code, day, ind_code, measure)
GROUP BY ALL HAVING missing_count > 0
