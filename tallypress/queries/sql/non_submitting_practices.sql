-- uses: new_rows, register_rows
SELECT day AS ach_date, code,
    EXISTS (SELECT 1 FROM new_rows r WHERE org_code = code AND r.day = due.day) AS sent_unflagged,
    (SELECT max(r.day) FROM new_rows r WHERE org_code = code AND r.day < due.day AND last_submission = 'Y')
        AS last_reported
FROM (
    SELECT DISTINCT day, code
    FROM (SELECT DISTINCT day FROM new_rows) JOIN register_rows ON day BETWEEN first_day AND last_day
    WHERE prescribing_setting = 4
    EXCEPT SELECT day, org_code FROM new_rows WHERE last_submission = 'Y'
) due
