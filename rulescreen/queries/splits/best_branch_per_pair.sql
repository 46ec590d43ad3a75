-- uses: ranked_ids, id_fields
SELECT indicator_ticker, trading_ticker, count(*) OVER pair AS candidates, branch, back_cagr, back_calmar, forward_cagr
FROM split_metrics JOIN id_fields USING (branch) WHERE passes
WINDOW pair AS (PARTITION BY indicator_ticker, trading_ticker)
QUALIFY place = min(place) OVER pair
