-- uses: cells, read_observations
WITH fetched AS (
    SELECT * FROM read_observations
    WHERE endpoint = 'KpiValue' AND trim(value, ' ') <> ''
      AND doncode IS NOT NULL AND kpi_year IS NOT NULL AND kpi_code IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY doncode, kpi_year, kpi_code ORDER BY reply_id, position) = 1
)
SELECT doncode, kpi_year, kpi_code,
       if(reply_id IS NULL, cells.number, fetched.number) AS number,
       if(reply_id IS NULL, cells.moment, fetched.moment) AS moment,
       CASE WHEN seq IS NULL THEN 'inserted'
            WHEN reply_id IS NULL THEN 'kept'
            WHEN cells.number IS NOT DISTINCT FROM fetched.number
                 AND cells.moment IS NOT DISTINCT FROM fetched.moment THEN 'confirmed'
            ELSE 'updated' END AS action
FROM cells FULL JOIN fetched USING (doncode, kpi_year, kpi_code)
