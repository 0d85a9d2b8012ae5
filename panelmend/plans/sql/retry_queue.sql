-- uses: attempts
WITH unrecovered AS (
    SELECT * FROM attempts
    QUALIFY NOT bool_or(accepted) OVER (
        PARTITION BY doncode, kpi_year, kpi_code ORDER BY posted_at DESC, attempt_id DESC)
)
SELECT doncode, kpi_year, kpi_code,
       last(value ORDER BY posted_at, attempt_id) AS value,
       last(source ORDER BY posted_at, attempt_id) AS source,
       last(status ORDER BY posted_at, attempt_id) AS last_status,
       count(*) AS failures, min(posted_at) AS failing_since
FROM unrecovered GROUP BY ALL
