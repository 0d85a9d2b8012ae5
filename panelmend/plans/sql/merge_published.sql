-- uses: listed_cells, attempts
WITH posted AS (
    SELECT * FROM attempts WHERE accepted
    QUALIFY row_number() OVER (
        PARTITION BY doncode, kpi_year, kpi_code ORDER BY posted_at DESC, attempt_id DESC) = 1
)
SELECT doncode, kpi_year, kpi_code,
       if(accepted, posted.value, listed.value) AS value,
       if(accepted, posted.source, listed.source) AS source,
       CASE WHEN accepted IS NULL THEN 'kept'
            WHEN seq IS NULL THEN 'inserted'
            WHEN posted.value IS NOT DISTINCT FROM listed.value THEN 'confirmed'
            ELSE 'updated' END AS action
FROM listed_cells listed FULL JOIN posted USING (doncode, kpi_year, kpi_code)
