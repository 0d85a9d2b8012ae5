-- uses: attempts
SELECT attempt_id, run_id, doncode, kpi_year, regexp_replace(kpi_code, '_IP$', '') AS kpi_code,
       status, message,
       bool_or(accepted) OVER (PARTITION BY doncode, kpi_year, attempts.kpi_code
                               ORDER BY posted_at DESC, attempt_id DESC) AS recovered
FROM attempts
QUALIFY NOT accepted
