-- uses: apply_overrides, merge_published
SELECT doncode, kpi_year, kpi_code, released.value, released.source, public.value AS published_value
FROM (SELECT * REPLACE (kpi_code || '_IP' AS kpi_code) FROM apply_overrides) released
LEFT JOIN merge_published public USING (doncode, kpi_year, kpi_code)
WHERE released.value IS DISTINCT FROM public.value
