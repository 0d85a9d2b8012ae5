-- uses: apply_overrides, public_figures
SELECT doncode, kpi_year, kpi_code || '_IP' AS kpi_code,
       if(value = 0, published_value, value) AS value,
       CASE WHEN value IS NOT DISTINCT FROM published_value THEN 'unchanged'
            WHEN value = 0 THEN 'withheld'
            ELSE 'sent' END AS outcome
FROM apply_overrides LEFT JOIN public_figures USING (doncode, kpi_year, kpi_code)
