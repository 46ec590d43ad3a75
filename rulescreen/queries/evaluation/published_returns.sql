-- as: daily_returns
-- embeds: evaluate_branches, evaluate_custom_indicators
SELECT *, 1::BIGINT AS run_id FROM (
    SELECT * FROM evaluate_branches
    UNION ALL
    SELECT * EXCLUDE (indicator_value) FROM evaluate_custom_indicators ANTI JOIN evaluate_branches USING (branch))
