-- uses: winner_pairs
WITH RECURSIVE candidates AS (
    SELECT rank, list(rank_a) AS clashes
    FROM split_winners LEFT JOIN (SELECT * FROM winner_pairs WHERE round(correlation, 6) >= 0.7) ON rank_b = rank
    GROUP BY rank
), picks AS (
    SELECT [rank] AS picked FROM candidates WHERE rank = 1
    UNION ALL
    SELECT list_append(picked, min(rank)) FROM picks, candidates
    WHERE len(picked) < 50 AND rank > picked[-1] AND NOT list_has_any(picked, clashes) GROUP BY picked
)
SELECT len(picked)::INT AS pick_no, branch, rank, back_cagr FROM picks JOIN split_winners ON rank = picked[-1]
