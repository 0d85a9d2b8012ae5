-- uses: attempts
WITH stamped AS (
    SELECT attempt_id, run_id,
           strftime(min(posted_at) OVER (PARTITION BY run_id), '%Y%m%d_%H%M%S') AS run_stamp,
           doncode, kpi_year, kpi_code, value, accepted
    FROM attempts
)
SELECT 'attempted' AS log_kind, * EXCLUDE (accepted) FROM stamped
UNION ALL
SELECT 'accepted', * EXCLUDE (accepted) FROM stamped WHERE accepted
