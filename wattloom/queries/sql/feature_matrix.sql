-- needs: scaled_cells, matrix_days, unscaled_cells
FROM scaled_cells SEMI JOIN matrix_days USING (guid, dt)
UNION ALL
FROM unscaled_cells
