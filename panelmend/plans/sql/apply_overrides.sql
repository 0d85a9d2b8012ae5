-- uses: prepare_release
WITH in_force AS (
    SELECT * FROM manual_overrides
    QUALIFY seq = max(seq) OVER (PARTITION BY doncode, kpi_year, kpi_code)
)
SELECT doncode, kpi_year, kpi_code, if(seq IS NULL, prepare_release.value, in_force.value) AS value,
       source, if(seq IS NULL, method, 'override') AS method
FROM prepare_release LEFT JOIN in_force USING (doncode, kpi_year, kpi_code)
