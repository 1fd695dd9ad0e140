-- uses: date_names, register_rows
SELECT DISTINCT day AS ach_date, code, name FROM date_names JOIN register_rows ON day BETWEEN first_day AND last_day
