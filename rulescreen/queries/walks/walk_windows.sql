-- The windows of every mode at every anchor.
SELECT mode, look_back_days, anchor,
       if(mode = 'exact', anchor - look_back_days, date_trunc('month', anchor - look_back_days)::DATE) AS back_start,
       if(mode LIKE 'whole%', last_day(anchor + look_forward_days), anchor + look_forward_days) AS forward_end
FROM (SELECT unnest(generate_series(DATE '2000-01-01', DATE '2023-12-01', INTERVAL 1 MONTH))::DATE AS anchor),
     (VALUES ('exact', 3650, 3650), ('snap_start', 90, 30),
             ('whole_months', 90, 30), ('whole_months_strict', 1080, 1080),
             ('sweep', 30, 30), ('sweep', 90, 30), ('sweep', 180, 30), ('sweep', 360, 30))
         AS modes(mode, look_back_days, look_forward_days)
