-- uses: checked_bar_lines
WITH latest AS (
    SELECT * FROM checked_bar_lines WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY line_no DESC) = 1
)
SELECT ticker, trade_date, (row_number() OVER by_date)::INT AS bar_no,
       open_price, high_price, low_price, close_price, volume,
       CASE WHEN lag(close_price) OVER by_date > 0 THEN close_price / lag(close_price) OVER by_date - 1
            WHEN lag(close_price) OVER by_date = 0 AND close_price > 0 THEN 'inf'::DOUBLE END AS pct_change
FROM latest
WINDOW by_date AS (PARTITION BY ticker ORDER BY trade_date)
