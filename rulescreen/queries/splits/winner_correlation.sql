-- uses: winner_pairs
SELECT * EXCLUDE (rank_a, rank_b) FROM winner_pairs WHERE rank_b <= 100
