-- uses: drop_folder_run
SELECT ach_date, count(*) AS fact_rows, count(DISTINCT org_code) AS org_count, ach_date = run AS names_the_release
FROM drop_folder_run GROUP BY ach_date, run
