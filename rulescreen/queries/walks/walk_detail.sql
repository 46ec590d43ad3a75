-- uses: walk_winners
SELECT anchor, branch, rank, back.cagr AS cagr_back, back.romad AS romad_back,
       ahead.cagr AS cagr_forward, ahead.romad AS romad_forward
FROM walk_winners WHERE ahead IS NOT NULL
