-- uses: new_feed_runs as runs, published
WITH named AS (
    SELECT f.* FROM runs f
    LEFT JOIN (
        SELECT DISTINCT run, code, name
        FROM register_rows JOIN (SELECT DISTINCT run FROM runs) ON run BETWEEN first_day AND last_day
    ) n ON f.org_code = n.code AND f.run = n.run
), typed AS (
    SELECT run, measure_type FROM named LEFT JOIN measure_entries ON coalesce(measure, 'UNALLOCATED') = code
)
SELECT run AS ach_date, fact_rows, named_rows - fact_rows AS name_copies, typed_rows - named_rows AS entry_copies,
    excluded_rows, typed_rows - excluded_rows - published_rows AS withdrawn_rows, published_rows
FROM (
    SELECT run, count(*) AS fact_rows,
        (SELECT count(*) FROM named t WHERE t.run = f.run) AS named_rows,
        (SELECT count(*) FROM typed t WHERE t.run = f.run) AS typed_rows,
        (SELECT count(*) FROM typed t WHERE t.run = f.run AND measure_type = 'Exclusion') AS excluded_rows,
        (SELECT count(*) FROM published t WHERE t.run = f.run) AS published_rows
    FROM runs f GROUP BY run
)
