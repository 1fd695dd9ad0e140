-- uses: new_feed_runs, old_feed_runs
SELECT * FROM new_feed_runs UNION ALL SELECT * FROM old_feed_runs
