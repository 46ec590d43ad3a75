-- uses: decode_branch_ids, align_pair_calendar
SELECT * FROM (
    SELECT branch,
           CASE WHEN NOT well_formed THEN 'malformed'
                WHEN indicator_ticker NOT IN (SELECT ticker FROM clean_bars) THEN 'no_signal_data'
                WHEN trading_ticker NOT IN (SELECT ticker FROM clean_bars) THEN 'no_traded_data'
                WHEN indicator <> 'rsi' OR period NOT BETWEEN 2 AND 200 THEN 'unknown_indicator'
                WHEN common_days IS NULL THEN 'no_common_dates' END AS reason
    FROM decode_branch_ids
    LEFT JOIN (SELECT indicator_ticker, trading_ticker, count(*) AS common_days FROM align_pair_calendar GROUP BY ALL)
    USING (indicator_ticker, trading_ticker)
) WHERE reason IS NOT NULL
