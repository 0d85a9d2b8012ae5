-- uses: change_report
SELECT * FROM change_report
WHERE kpi_code = 'KPI_ClimateHeat_CPD_IP' AND (value <> 0 OR published_value <> 0)
