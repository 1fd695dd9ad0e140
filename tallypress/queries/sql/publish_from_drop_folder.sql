-- uses: drop_folder_run as runs, published
SELECT * EXCLUDE (edition, run) FROM published
