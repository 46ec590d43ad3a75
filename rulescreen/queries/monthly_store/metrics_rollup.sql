-- uses: yearly_spans, span_rollups
SELECT branch, span AS calendar_year, * EXCLUDE (span, side, branch) FROM span_rollups WHERE side = 'forward'
