-- uses: resolve_cells
SELECT * EXCLUDE (moment) FROM resolve_cells
