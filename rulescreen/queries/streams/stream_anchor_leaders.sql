-- uses: top_by_romad
SELECT * FROM top_by_romad
