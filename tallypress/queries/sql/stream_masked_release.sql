-- uses: judged_facts, measure_entries
SELECT org_code, ach_date, ind_code, measure, CASE WHEN masked THEN '*' ELSE value::VARCHAR END AS value
FROM judged_facts
WHERE NOT EXISTS (SELECT 1 FROM measure_entries WHERE code = measure)
    OR EXISTS (SELECT 1 FROM measure_entries WHERE code = measure AND measure_type IS DISTINCT FROM 'Exclusion')
