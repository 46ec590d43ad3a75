-- uses: ordered_grid
SELECT * EXCLUDE (grid_position) FROM ordered_grid
