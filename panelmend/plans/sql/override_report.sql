-- uses: prepare_release
SELECT seq, doncode, kpi_code, prepared.source IS NOT NULL AS matched,
       if(matched, lag(correction.value, 1, prepared.value) OVER in_turn, NULL) AS old_value,
       correction.value AS new_value,
       if(matched AND coalesce(new_value, old_value) IS NOT NULL,
          coalesce(new_value, 0) - coalesce(old_value, 0), NULL) AS difference,
       matched AND lead(seq) OVER in_turn IS NULL AS in_force
FROM manual_overrides correction
LEFT JOIN prepare_release prepared USING (doncode, kpi_year, kpi_code)
WHERE kpi_year = 2023
WINDOW in_turn AS (PARTITION BY doncode, kpi_code ORDER BY seq)
