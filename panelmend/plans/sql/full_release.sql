-- uses: impute_column_gated
SELECT doncode, kpi_year, kpi_code || '_IP' AS kpi_code, trunc(filled)::BIGINT AS value,
       if(original IS NULL, 'I', 'NSI') AS source
FROM impute_column_gated WHERE kpi_year = 2022
