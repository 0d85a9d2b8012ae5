-- uses: fillable_gaps
WITH sized AS (
    SELECT doncode, zone, arg_max(number, kpi_year) AS size
    FROM members JOIN cells USING (doncode)
    WHERE kpi_code = 'KPI_PeopleVol_Tot' AND kpi_year BETWEEN 2020 AND 2023 AND number IS NOT NULL
    GROUP BY ALL
), candidates AS (
    SELECT doncode AS donor, zone, kpi_code, size AS donor_size, number
    FROM sized JOIN cells USING (doncode) WHERE kpi_year = 2023 AND number IS NOT NULL
)
SELECT doncode, kpi_code, donor, abs(donor_size - size) AS distance, number AS proposed
FROM fillable_gaps LEFT JOIN sized USING (doncode) LEFT JOIN candidates USING (zone, kpi_code)
WHERE history_years = 0
QUALIFY row_number() OVER (PARTITION BY doncode, kpi_code ORDER BY distance, donor) = 1
