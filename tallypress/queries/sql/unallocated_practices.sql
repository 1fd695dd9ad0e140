-- uses: new_rows, practices, register_rows
SELECT org_code, day AS ach_date,
    CASE WHEN EXISTS (FROM register_rows WHERE code = org_code AND day BETWEEN first_day AND last_day) THEN 'no_name'
        WHEN EXISTS (FROM org_register WHERE code = org_code AND close_date < day) THEN 'closed'
        WHEN NOT EXISTS (FROM org_register WHERE code = org_code AND open_date <= day) THEN 'not_open'
        ELSE 'no_record' END AS reason,
    (SELECT name FROM org_register WHERE code = org_code AND name IS NOT NULL AND record_start_date <= day
        ORDER BY record_start_date DESC, name LIMIT 1) AS last_known_name
FROM (
    SELECT DISTINCT org_code, day FROM new_rows
    WHERE last_submission = 'Y' AND day IS NOT NULL AND org_code IN (SELECT code FROM practices)
)
WHERE NOT EXISTS (FROM register_rows WHERE code = org_code AND day BETWEEN first_day AND last_day AND name IS NOT NULL)
