-- uses: saves, measures, members
WITH cutoffs AS (
    SELECT (DATE '2024-01-01' + to_months(range::INT))::DATE AS cutoff FROM range(1, 13)
), seen AS (
    SELECT cutoff, doncode, kpi_year, kpi_code, arg_min_null(number, seq) AS number
    FROM saves JOIN cutoffs ON make_timestamp(epoch_us(saved_at)) < cutoff
    WHERE doncode IS NOT NULL AND text IS NOT NULL AND kpi_year BETWEEN 2020 AND 2023
    GROUP BY ALL
), series AS (
    SELECT cutoff, doncode, kpi_code, max(number) FILTER (WHERE kpi_year = 2023) AS reported,
           list(number ORDER BY kpi_year) FILTER (
               WHERE kpi_year < 2023 AND number IS NOT NULL) AS earlier
    FROM seen GROUP BY ALL
), filled AS (
    SELECT cutoff, kpi_code, reported,
           bool_or(kpi_code = 'KPI_WasSubmitted' AND reported = 1) OVER entity AS submitted,
           bool_or(kpi_code = 'KPI_NSGS_WasSubmitted' AND reported = 1) OVER entity AS governance,
           CASE WHEN reported IS NOT NULL OR members.doncode IS NULL THEN NULL
                WHEN submitted AND (family <> 'governance' OR governance) THEN NULL
                WHEN family = 'reach' THEN list_avg(earlier)
                ELSE earlier[-1] END AS fill
    FROM series LEFT JOIN measures USING (kpi_code) LEFT JOIN members USING (doncode)
    WINDOW entity AS (PARTITION BY cutoff, doncode)
)
SELECT cutoff, kpi_code, count(reported) AS reported_cells, count(fill) AS filled_cells,
       coalesce(sum(trunc(coalesce(reported, fill))::BIGINT), 0)::BIGINT AS total,
       total - lag(total) OVER (PARTITION BY kpi_code ORDER BY cutoff) AS revision
FROM cutoffs CROSS JOIN measures LEFT JOIN filled USING (cutoff, kpi_code)
GROUP BY cutoff, kpi_code
