-- uses: coded_facts
SELECT org_code, ach_date, ind_code,
    coalesce(avg(value) FILTER (measure = 'AWAYLONG'), 0) AS awaylong,
    coalesce(avg(value) FILTER (measure = 'BOXFAULT'), 0) AS boxfault,
    coalesce(avg(value) FILTER (measure = 'COURSEFULL'), 0) AS coursefull,
    coalesce(avg(value) FILTER (measure = 'COURSENO'), 0) AS courseno,
    coalesce(avg(value) FILTER (measure = 'DIARYNO'), 0) AS diaryno,
    coalesce(avg(value) FILTER (measure = 'METERNO'), 0) AS meterno,
    coalesce(avg(value) FILTER (measure = 'NEWJOIN'), 0) AS newjoin,
    coalesce(avg(value) FILTER (measure = 'PLANNO'), 0) AS planno,
    coalesce(avg(value) FILTER (measure = 'REFITNO'), 0) AS refitno,
    coalesce(avg(value) FILTER (measure = 'SHIFTEND'), 0) AS shiftend,
    coalesce(avg(value) FILTER (measure = 'SHOENO'), 0) AS shoeno,
    coalesce(avg(value) FILTER (measure = 'TALKNO'), 0) AS talkno
FROM coded_facts
WHERE measure IN ('AWAYLONG', 'BOXFAULT', 'COURSEFULL', 'COURSENO', 'DIARYNO', 'METERNO', 'NEWJOIN', 'PLANNO',
    'REFITNO', 'SHIFTEND', 'SHOENO', 'TALKNO')
GROUP BY ALL
