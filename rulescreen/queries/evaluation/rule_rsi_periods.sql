-- as: rsi_requests
SELECT DISTINCT indicator_ticker AS ticker, period FROM rules
