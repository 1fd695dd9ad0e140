-- uses: logged_checks
WITH numbered AS (
    SELECT DISTINCT *, dense_rank() OVER (PARTITION BY check_name ORDER BY run_date) AS run_no,
        max(run_date) OVER (PARTITION BY check_name) AS latest
    FROM logged_checks WHERE run_date IS NOT NULL
), streaks AS (
    SELECT check_name, code, latest, min(run_date) AS first_run, max(run_date) AS last_run, count(*) AS runs
    FROM (SELECT *, run_no - row_number() OVER (PARTITION BY check_name, code ORDER BY run_no) AS streak FROM numbered)
    WHERE code <> 'No Issues'
    GROUP BY check_name, code, latest, streak
)
SELECT check_name, code, min(first_run) AS first_run, max(last_run) AS last_run, sum(runs)::BIGINT AS run_count,
    max(runs) AS longest_streak, bool_or(last_run = latest) AS still_open
FROM streaks GROUP BY ALL
