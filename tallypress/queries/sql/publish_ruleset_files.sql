-- uses: new_feed_runs as runs, published, indicator_entries
SELECT ruleset, p.* EXCLUDE (edition, run)
FROM published p JOIN indicator_entries ON ind_code = indicator_id
WHERE ruleset IS NOT NULL
