-- Every period of each indicator's last complete line, with the number of its first.
SELECT lower(indicator_name) AS indicator, min(line_no) AS indicator_line,
       unnest(generate_series(arg_max(period_begin, line_no), arg_max(period_end, line_no)))::INT AS period
FROM indicator_spec
WHERE indicator_name IS NOT NULL AND period_begin IS NOT NULL AND period_end IS NOT NULL
GROUP BY indicator
