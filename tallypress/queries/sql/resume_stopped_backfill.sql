-- uses: both_feeds_runs as runs, published
SELECT run AS ach_date, edition AS layout, count(*) AS row_count, count(*) FILTER (value = '*') AS masked_count,
    count(DISTINCT practice_code) AS practice_count
FROM published
GROUP BY run, edition
QUALIFY edition = min(edition) OVER (PARTITION BY run)
