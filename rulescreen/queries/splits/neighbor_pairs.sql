-- uses: ranked_ids, id_fields
-- Every well-formed back-complete branch with each of its neighbors, or with nulls if it has none.
WITH points AS (SELECT * FROM split_metrics JOIN id_fields USING (branch))
SELECT a.branch, a.back_cagr, b.branch AS other, b.back_cagr AS other_cagr, b.place AS other_place
FROM points AS a LEFT JOIN points AS b
  ON a.indicator = b.indicator AND a.indicator_ticker = b.indicator_ticker AND a.trading_ticker = b.trading_ticker
 AND a.direction = b.direction AND a.days = b.days AND a.branch <> b.branch
 AND abs(a.period - b.period) <= 1 AND round(abs(a.threshold - b.threshold), 12) <= 1
