-- uses: reply_elements
SELECT element ->> 'KPI_DON_code' AS kpi_don_code,
       element ->> 'NSO_DON_name' AS nso_don_name,
       element ->> 'NSO_ZON_name' AS nso_zon_name,
       element ->> 'iso_3' AS iso_3
FROM reply_elements
WHERE endpoint = 'entities' AND kpi_don_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY kpi_don_code ORDER BY reply_id DESC, position) = 1
