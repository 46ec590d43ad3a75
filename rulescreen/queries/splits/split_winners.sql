-- uses: split_metrics
SELECT span, branch, (row_number() OVER (PARTITION BY span ORDER BY place))::INT AS rank,
       * EXCLUDE (span, branch, place, passes)
FROM split_metrics WHERE passes QUALIFY rank <= 25000
