-- uses: apply_overrides, public_figures
SELECT doncode, kpi_code, value, source, published_value,
       CASE WHEN value IS NOT DISTINCT FROM published_value THEN 'none'
            WHEN published_value IS NULL THEN 'added'
            WHEN value IS NULL THEN 'blanked'
            ELSE 'revised' END AS change
FROM apply_overrides LEFT JOIN public_figures USING (doncode, kpi_year, kpi_code)
