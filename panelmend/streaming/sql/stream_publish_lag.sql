-- uses: saves, attempts
SELECT seq, attempt_id, doncode, kpi_year, saves.kpi_code,
       (epoch_us(posted_at) - epoch_us(saved_at)) // 1000000 AS lag_seconds
FROM saves JOIN attempts USING (doncode, kpi_year)
WHERE text IS NOT NULL AND accepted AND attempts.kpi_code = saves.kpi_code || '_IP'
  AND epoch_us(posted_at) - epoch_us(saved_at) BETWEEN 0 AND 168 * 3600 * 1000000::BIGINT
