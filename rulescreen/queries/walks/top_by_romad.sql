-- uses: snap_start_windows, walk_winners
SELECT anchor, branch, rank, back.cagr AS cagr_back, back.romad AS romad_back FROM walk_winners
