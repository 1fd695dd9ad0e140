-- uses: metadata
SELECT DISTINCT code FROM metadata WHERE measure_type = 'PCA' AND code IS NOT NULL
