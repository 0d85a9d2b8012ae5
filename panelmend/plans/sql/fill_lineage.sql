-- uses: filled_cells
WITH used AS (
    SELECT doncode, kpi_code, donor.kpi_year AS donor_year, method,
           donor.seq AS donor_seq, donor.number AS donor_number
    FROM filled_cells gap JOIN cells donor USING (doncode, kpi_code)
    WHERE gap.kpi_year = 2023 AND was_filled
      AND donor.kpi_year BETWEEN 2020 AND 2022 AND donor.number IS NOT NULL
    QUALIFY method = 'mean' OR donor_year = max(donor_year) OVER (PARTITION BY doncode, kpi_code)
)
SELECT *, 1 / count(*) OVER (PARTITION BY doncode, kpi_code) AS weight FROM used
