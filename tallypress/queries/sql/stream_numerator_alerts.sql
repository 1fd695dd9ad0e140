-- uses: mapped_rows
SELECT DISTINCT org_code, submit_user_id, day AS ach_date, ind_code, sent_at, n.value AS numerator, d.value AS denominator
FROM mapped_rows n JOIN mapped_rows d USING (org_code, submit_user_id, day, ind_code, sent_at)
WHERE n.measure = 'Numerator' AND d.measure = 'Denominator' AND n.value > d.value
