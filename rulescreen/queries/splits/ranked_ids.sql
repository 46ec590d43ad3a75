-- as: ids
-- uses: standard_spans, split_metrics
SELECT branch AS id FROM split_metrics
