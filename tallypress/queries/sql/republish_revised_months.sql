-- uses: both_editions_runs as runs, published
SELECT practice_code, practice_name, quality_service, ach_date, ind_code, measure, value,
    count(*) FILTER (edition = 'first') AS copies_before, count(*) FILTER (edition = 'new') AS copies_after
FROM published
WHERE run IN (SELECT run FROM published WHERE edition = 'first')
GROUP BY ALL
HAVING copies_before <> copies_after
