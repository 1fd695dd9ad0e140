-- uses: date_names
SELECT day AS ach_date, strftime(day, '%d/%m/%Y') AS published_date, monthname(day) AS month_name,
    stem AS file_name, stem || '_By_Ruleset' AS bundle_name, financial_year,
    financial_year || '/CSV_archive/' || monthname(day) AS csv_folder,
    financial_year || '/Zip_archive/' || monthname(day) AS zip_folder
FROM date_names
