-- uses: clean_bars
SELECT bar.ticker, bar.trade_date, bar.close_price,
       earlier.close_price AS previous_close, later.close_price AS next_close,
       if(bar.close_price > previous_close, 'up', 'down') AS direction
FROM clean_bars AS bar
JOIN clean_bars AS earlier ON earlier.ticker = bar.ticker AND earlier.bar_no = bar.bar_no - 1
JOIN clean_bars AS later ON later.ticker = bar.ticker AND later.bar_no = bar.bar_no + 1
WHERE previous_close > 0 AND round(abs(bar.close_price / previous_close - 1), 6) >= 0.5
  AND round(abs(next_close / previous_close - 1), 6) <= 0.1
