-- uses: panel_cells
WITH lookbacks AS (
    SELECT range::INT AS lookback FROM range(1, 6)
), released AS (
    SELECT lookback, cell.doncode, cell.kpi_code, cell.number,
           CASE WHEN reason IS NULL THEN cell.number
                WHEN family = 'reach' THEN list_avg(list(earlier.number ORDER BY earlier.kpi_year))
                ELSE arg_max(earlier.number, earlier.kpi_year) END AS filled
    FROM panel_cells cell CROSS JOIN lookbacks
    LEFT JOIN cells earlier
      ON earlier.doncode = cell.doncode AND earlier.kpi_code = cell.kpi_code
     AND earlier.kpi_year BETWEEN 2023 - lookback AND 2022
    WHERE cell.kpi_year = 2023
    GROUP BY lookback, cell.doncode, cell.kpi_code, cell.number, reason, family
)
SELECT lookback, kpi_code, count(filled) - count(number) AS filled_cells,
       count(doncode) - count(filled) AS missing_cells,
       coalesce(sum(trunc(filled)::BIGINT), 0)::BIGINT AS total
FROM lookbacks CROSS JOIN measures LEFT JOIN released USING (lookback, kpi_code)
GROUP BY ALL
