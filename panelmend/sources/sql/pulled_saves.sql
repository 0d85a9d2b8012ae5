-- uses: read_observations
SELECT [reply_id, position] AS seq, doncode, kpi_year, kpi_code, value
FROM read_observations WHERE endpoint = 'KpiValue'
