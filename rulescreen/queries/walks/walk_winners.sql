-- uses: window_scores
-- Every mode's winners, with all scores of each side as a struct; ahead is null without forward rows.
WITH ranked AS (
    SELECT mode, look_back_days, anchor, forward_end, branch, window_scores AS back,
           (row_number() OVER (PARTITION BY mode, look_back_days, anchor
                               ORDER BY round(romad, 6) DESC NULLS LAST, branch))::INT AS rank
    FROM window_scores
    WHERE side = 'back'
      AND round(cagr, 6) >= CASE WHEN mode = 'calendar' THEN 0.05 WHEN look_back_days > 360 THEN 5 ELSE 10 END
      AND (mode NOT IN ('exact', 'calendar')
           OR branch IN (SELECT branch FROM compact_daily_store WHERE strftime(trade_date, '%Y-%m') = '2018-12'))
    QUALIFY rank <= if(look_back_days > 360, 5000, 100)
)
SELECT * FROM ranked
LEFT JOIN (SELECT mode, look_back_days, anchor, branch, window_scores AS ahead
           FROM window_scores WHERE side = 'forward')
USING (mode, look_back_days, anchor, branch)
