-- uses: good_records
SELECT file_name, ach_date, make_timestamp(epoch_us(landed_at)) AS landed_at, count(*) AS record_count,
    TRY_CAST(sum(value) AS BIGINT) AS value_total
FROM good_records JOIN drop_files USING (file_name) GROUP BY ALL
