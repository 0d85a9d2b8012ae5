-- uses: saves
WITH in_force AS (
    SELECT * FROM manual_overrides
    QUALIFY seq = max(seq) OVER (PARTITION BY doncode, kpi_year, kpi_code)
)
SELECT doncode, kpi_year, kpi_code, in_force.seq AS override_seq, in_force.value AS override_value,
       count(*) AS later_saves,
       last(number ORDER BY saved_at, saves.seq) AS latest_number,
       make_timestamp(epoch_us(max(saved_at))) AS latest_saved_at
FROM in_force JOIN saves USING (doncode, kpi_year, kpi_code)
WHERE saved_at > entered_at AND number IS NOT NULL
GROUP BY ALL
