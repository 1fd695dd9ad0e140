WITH versions AS (
    SELECT DISTINCT code, name, record_start_date AS first_day, record_end_date AS last_day FROM org_register
), sound AS (
    SELECT code, first_day, coalesce(last_day, DATE '20000-01-01') AS last_day
    FROM versions WHERE first_day <= coalesce(last_day, first_day)
), depths AS (
    SELECT code, day,
        least((SELECT count(*) FROM sound s WHERE s.code = d.code AND day BETWEEN first_day AND last_day), 2) AS depth
    FROM (SELECT DISTINCT code, unnest([first_day, last_day + 1]) AS day FROM sound) d
), runs AS (
    SELECT *, lead(day) OVER (PARTITION BY code ORDER BY day) - 1 AS until
    FROM (FROM depths QUALIFY depth IS DISTINCT FROM lag(depth) OVER (PARTITION BY code ORDER BY day))
)
SELECT code, 'no_start' AS fault, first_day AS from_date, last_day AS to_date FROM versions WHERE first_day IS NULL
UNION SELECT code, 'reversed', first_day, last_day FROM versions WHERE last_day < first_day
UNION SELECT code, 'overlap', day, nullif(until, DATE '20000-01-01') FROM runs WHERE depth = 2
UNION SELECT code, 'gap', day, until FROM runs WHERE depth = 0 AND until IS NOT NULL
