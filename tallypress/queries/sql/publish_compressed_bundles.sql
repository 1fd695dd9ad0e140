-- uses: new_feed_runs as runs, published, indicator_entries, date_names
SELECT stem || bundle_suffix AS bundle, stem || member_suffix AS member, financial_year,
    count(*) AS row_count, count(*) FILTER (value = '*') AS masked_count
FROM (
    SELECT run, value, '' AS bundle_suffix, '' AS member_suffix FROM published
    UNION ALL
    SELECT run, value, '_By_Ruleset', '_' || ruleset
    FROM published JOIN indicator_entries ON ind_code = indicator_id
    WHERE ruleset IS NOT NULL
) JOIN date_names ON run = day
GROUP BY ALL
