SELECT *,
    CASE WHEN regexp_full_match(ach_date, '[0-9]{8}') AND ach_date NOT LIKE '0000%'
        THEN try_strptime(ach_date, '%Y%m%d')::DATE END AS day,
    CASE WHEN regexp_full_match(submit_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND submit_date NOT LIKE '%0000'
            AND regexp_full_match(submit_time, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
        THEN try_strptime(submit_date || ' ' || submit_time, '%d/%m/%Y %H:%M:%S') END AS sent_at
FROM submissions
