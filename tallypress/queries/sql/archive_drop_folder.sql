SELECT file_name, left(file_name, greatest(length(file_name) - 4, 0)) || '_20251201' || right(file_name, 4)
        AS archived_name,
    DATE '2025-12-01' AS archived_on, strlen(content) AS byte_count, sha256(content) AS sha256
FROM drop_files
