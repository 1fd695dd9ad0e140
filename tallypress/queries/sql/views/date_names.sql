-- uses: new_rows, old_rows
SELECT day, 'Release' || strftime(day, '%B%y') AS stem,
    CASE WHEN month(day) >= 4 THEN strftime(day, '%y') || '_' || (year(day) % 100 + 1)
        ELSE (year(day) % 100 - 1) || '_' || strftime(day, '%y') END AS financial_year
FROM (SELECT day FROM new_rows UNION SELECT day FROM old_rows)
WHERE day IS NOT NULL
