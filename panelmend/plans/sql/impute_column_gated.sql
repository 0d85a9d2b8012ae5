-- uses: capped_mean_fill
WITH first_pass AS (
    SELECT panel_cells.*,
           CASE WHEN NOT registered THEN number
                WHEN bool_or(kpi_year = 2022 AND reason = 'unsubmitted')
                     OVER (PARTITION BY kpi_code) IS NOT TRUE THEN number
                WHEN family = 'reach' THEN capped_mean_fill.filled
                ELSE last_value(number IGNORE NULLS) OVER (
                    PARTITION BY doncode, kpi_code ORDER BY kpi_year RANGE 3 PRECEDING)
           END AS once
    FROM panel_cells LEFT JOIN capped_mean_fill USING (doncode, kpi_year, kpi_code)
    WHERE kpi_year BETWEEN 2018 AND 2022
)
SELECT doncode, kpi_year, kpi_code, number AS original,
       if(registered AND bool_or(kpi_year = 2022 AND reason = 'section' AND once IS NULL)
                         OVER (PARTITION BY kpi_code),
          last_value(once IGNORE NULLS) OVER (
              PARTITION BY doncode, kpi_code ORDER BY kpi_year RANGE 3 PRECEDING),
          once) AS filled
FROM first_pass
