-- uses: incremental_release
WITH modes (mode, cells, seconds_per_cell) AS (
    SELECT 'changes', count(*), 0.5::DOUBLE FROM incremental_release
    UNION ALL SELECT 'changes_slow', count(*), 1 FROM incremental_release
    UNION ALL SELECT 'everything', count(*), 0.5 FROM prepare_release
)
SELECT *, cells * seconds_per_cell / 60 AS minutes FROM modes
