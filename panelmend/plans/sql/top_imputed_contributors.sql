-- uses: filled_cells
WITH shares AS (
    SELECT *, value / nullif(sum(value) OVER (PARTITION BY kpi_code), 0) AS share
    FROM filled_cells WHERE kpi_year = 2023
)
SELECT kpi_code,
       row_number() OVER (PARTITION BY kpi_code ORDER BY value DESC, doncode)::INT AS place,
       doncode, nso_don_name, value, share
FROM shares WHERE was_filled
QUALIFY place <= 10
