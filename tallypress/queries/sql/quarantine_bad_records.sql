-- uses: judged_records
SELECT file_name, record_no, reason FROM judged_records WHERE reason IS NOT NULL
