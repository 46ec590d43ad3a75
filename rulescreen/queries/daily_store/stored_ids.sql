-- as: ids
SELECT DISTINCT branch AS id FROM daily_returns
