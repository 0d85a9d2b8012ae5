-- uses: filled_cells
-- Each method's prediction of every reported cell that has a history.
SELECT doncode, kpi_year, kpi_code, methods.method,
       if(methods.method = 'mean', earlier_mean, earlier_latest) AS predicted,
       abs(predicted - number) AS abs_error,
       if(abs_error = 0, 0, abs_error / (abs(predicted) + abs(number))) AS rel_error
FROM filled_cells CROSS JOIN (VALUES ('mean'), ('carry_forward')) methods (method)
WHERE registered AND kpi_year >= 2019 AND number IS NOT NULL AND predicted IS NOT NULL
