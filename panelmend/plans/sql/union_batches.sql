SELECT origin, seq, doncode, kpi_year, kpi_code, value, source,
       make_timestamp(epoch_us(saved_at)) AS saved_at,
       make_timestamp(epoch_us(entered_at)) AS entered_at, reason
FROM (
    SELECT 'kpi_values' AS origin, * FROM kpi_values
    UNION ALL BY NAME
    SELECT 'published_values' AS origin, * REPLACE (value::VARCHAR AS value) FROM published_values
    UNION ALL BY NAME
    SELECT 'manual_overrides' AS origin, * REPLACE (value::VARCHAR AS value) FROM manual_overrides
)
