-- uses: new_rows, practices
SELECT day AS ach_date, org_code,
    CASE WHEN org_code IS NULL THEN 'no_code'
        WHEN org_code IN (SELECT code FROM org_register) THEN 'other_setting'
        WHEN org_code IN (SELECT network_code FROM network_members) THEN 'network'
        WHEN translate(trim(org_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            IN (SELECT code FROM practices) THEN 'miskeyed'
        ELSE 'unlisted' END AS reason,
    count(*) AS row_count
FROM new_rows
WHERE last_submission = 'Y' AND day IS NOT NULL AND NOT EXISTS (SELECT 1 FROM practices WHERE code = org_code)
GROUP BY day, org_code
