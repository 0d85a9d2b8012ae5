-- uses: cells, families, members
-- The panel rows of 2016 to 2023 with their submission flags.
WITH present AS (
    SELECT doncode, kpi_year::INT AS kpi_year FROM members, range(2016, 2024) years (kpi_year)
    UNION
    SELECT doncode, kpi_year FROM cells SEMI JOIN families USING (kpi_code)
), flags AS (
    SELECT doncode, kpi_year,
           bool_or(kpi_code = 'KPI_WasSubmitted' AND number = 1) AS whole,
           bool_or(kpi_code = 'KPI_NSGS_WasSubmitted' AND number = 1) AS governance
    FROM cells GROUP BY ALL
)
SELECT present.*, members.doncode IS NOT NULL AS registered, nso_don_name, zone, iso_3,
       whole IS TRUE AS submitted, governance IS TRUE AS submitted_governance
FROM present LEFT JOIN members USING (doncode) LEFT JOIN flags USING (doncode, kpi_year)
WHERE kpi_year BETWEEN 2016 AND 2023
