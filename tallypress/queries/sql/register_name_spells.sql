-- uses: register_rows
WITH valid AS (SELECT DISTINCT code, name, first_day, last_day FROM register_rows WHERE first_day <= last_day),
starts AS (
    SELECT code, name, first_day FROM valid v
    WHERE NOT EXISTS (SELECT 1 FROM valid o WHERE o.code = v.code AND o.name IS NOT DISTINCT FROM v.name
        AND v.first_day - 1 BETWEEN o.first_day AND o.last_day)
), ends AS (
    SELECT code, name, last_day FROM valid v
    WHERE NOT EXISTS (SELECT 1 FROM valid o WHERE o.code = v.code AND o.name IS NOT DISTINCT FROM v.name
        AND v.last_day + 1 BETWEEN o.first_day AND o.last_day)
)
SELECT s.code, s.name, first_day AS valid_from, nullif(min(last_day), DATE '20000-01-01') AS valid_to
FROM starts s JOIN ends e ON s.code = e.code AND s.name IS NOT DISTINCT FROM e.name AND last_day >= first_day
GROUP BY ALL
