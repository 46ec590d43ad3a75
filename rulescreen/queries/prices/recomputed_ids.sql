-- embeds: branches_to_recompute
SELECT branch FROM branches_to_recompute
