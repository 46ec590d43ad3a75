-- uses: grid_shards, back_forward_report
SELECT * FROM back_forward_report
