-- uses: new_rows
SELECT org_code, day AS ach_date, ind_code, field_name, count(DISTINCT value) AS value_count,
    min(value) AS lowest_value, max(value) AS highest_value, count(DISTINCT submit_user_id) AS sender_count
FROM new_rows
WHERE last_submission = 'Y' AND day IS NOT NULL AND org_code IS NOT NULL AND ind_code IS NOT NULL
    AND field_name IS NOT NULL AND value IS NOT NULL
GROUP BY ALL HAVING value_count > 1
