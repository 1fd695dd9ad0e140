-- uses: conformed
SELECT day AS ach_date, count(*) AS raw_rows, count(*) FILTER (fate = 1) AS unusable_rows,
    count(*) FILTER (fate = 2) AS other_org_rows, count(*) FILTER (fate = 3) AS superseded_rows,
    count(*) FILTER (fate = 4) AS kept_rows, count(*) FILTER (fate = 4 AND NOT mapped) AS unmapped_rows,
    (SELECT count(*) FROM conformed c WHERE c.ach_date = day) AS conformed_rows
FROM (
    SELECT day,
        CASE WHEN day IS NULL OR value IS NULL THEN 1
            WHEN org_code IS NULL OR org_code NOT IN (SELECT code FROM practices) THEN 2
            WHEN last_submission IS DISTINCT FROM 'Y' THEN 3 ELSE 4 END AS fate,
        EXISTS (SELECT 1 FROM field_map m WHERE r.ind_code IS NOT DISTINCT FROM m.ind_code
            AND r.field_name IS NOT DISTINCT FROM m.field_name) AS mapped
    FROM new_rows r
)
GROUP BY day
