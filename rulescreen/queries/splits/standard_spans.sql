-- as: month_spans
SELECT * FROM (VALUES (0, 'back', '2010-02', '2015-12'), (0, 'forward', '2015-01', '2018-06'))
    AS spans(span, side, first_month, last_month)
