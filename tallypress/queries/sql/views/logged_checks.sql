SELECT check_name,
    CASE WHEN run_date LIKE '%0000%' THEN NULL
        WHEN regexp_full_match(run_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(run_date, '%d/%m/%Y')::DATE
        WHEN regexp_full_match(run_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(run_date, '%Y-%m-%d')::DATE
    END AS run_date,
    code
FROM check_history
