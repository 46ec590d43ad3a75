-- uses: ordered_grid
SELECT grid_position, branch FROM ordered_grid WHERE grid_position <= 1000
