-- uses: standard_spans, split_metrics
SELECT * EXCLUDE (span, place, passes) FROM split_metrics
