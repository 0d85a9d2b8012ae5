-- uses: incremental_release, attempts
WITH answers AS (
    SELECT doncode, kpi_year, kpi_code, status, message, accepted FROM attempts
    QUALIFY row_number() OVER (
        PARTITION BY doncode, kpi_year, kpi_code ORDER BY posted_at DESC, attempt_id DESC) = 1
)
SELECT doncode, kpi_year, kpi_code, value,
       if(accepted IS NULL, 200, status) AS status,
       if(accepted IS NULL, 'OK', message) AS message,
       accepted IS NOT FALSE AS accepted,
       if(accepted IS NOT FALSE, value, published_value) AS stored_value
FROM incremental_release LEFT JOIN answers USING (doncode, kpi_year, kpi_code)
