-- uses: file_headers
SELECT file_name, layout, coalesce(len(header), 0)::INT AS heading_count,
    (SELECT count(*) FROM file_records r WHERE r.file_name = h.file_name AND record_no > 0) AS record_count,
    CASE WHEN layout = 'unknown' THEN
        coalesce(array_to_string(list_filter(new_header, lambda h: NOT list_contains(header, h)), ','), '')
    END AS missing_headings
FROM file_headers h
