-- uses: incremental_release
SELECT doncode, kpi_code, changed.value, published_value,
       coalesce(changed.value, 0) - coalesce(published_value, 0) AS delta,
       year_before.value AS previous_value
FROM incremental_release changed
LEFT JOIN (SELECT * FROM listed_cells WHERE kpi_year = 2022) year_before USING (doncode, kpi_code)
