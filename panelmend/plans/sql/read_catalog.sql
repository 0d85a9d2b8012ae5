-- uses: reply_elements
SELECT element ->> 'KPI_Code' AS kpi_code,
       element ->> 'KPI_Note' AS kpi_note,
       element ->> 'KPI_Name' AS kpi_name,
       element ->> '$.details.section' AS section,
       element ->> '$.details.unit' AS unit,
       element ->> '$.details.parent_code' AS parent_code
FROM reply_elements
WHERE reply_id = (SELECT max(reply_id) FROM replies WHERE good AND endpoint = 'indicator')
  AND (element ->> 'KPI_Code') IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY element ->> 'KPI_Code' ORDER BY position) = 1
