-- uses: populate_indicators
WITH lines AS (
    SELECT 'data' AS folder, ticker, trade_date, close_price, [open_price, high_price, low_price, volume] AS fields,
           0 AS rsi_total
    FROM clean_bars
    UNION ALL
    SELECT 'indicator_data', ticker, trade_date, close_price,
           [open_price, high_price, low_price, volume, pct_change] || rsi, coalesce(list_sum(rsi), 0)
    FROM populate_indicators
)
SELECT folder, ticker || '.csv' AS file_name,
       'date,open,high,low,close,volume'
           || if(folder = 'data', '', ',pct_change,rsi_' || array_to_string(range(2, 201), ',rsi_')) AS header,
       count(*) AS data_lines, sum(len([x FOR x IN fields IF x IS NULL OR isnan(x)]))::BIGINT AS empty_fields,
       strftime(min(trade_date), '%Y%m%d 00:00') AS first_date, strftime(max(trade_date), '%Y%m%d 00:00') AS last_date,
       sum(close_price) AS close_sum, sum(rsi_total) AS rsi_sum
FROM lines WHERE strlen(ticker) BETWEEN 1 AND 200 AND NOT regexp_matches(ticker, '[/:\p{Cc}]')
GROUP BY folder, ticker
