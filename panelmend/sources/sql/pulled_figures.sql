-- uses: read_observations
SELECT [reply_id, position] AS seq, doncode, kpi_year, kpi_code,
       trunc(number)::BIGINT AS value, NULL::VARCHAR AS source
FROM read_observations WHERE endpoint = 'KpiImputedValue'
