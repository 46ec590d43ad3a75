WITH files AS (
    SELECT file_name, regexp_split_to_array(csv_text, '\r?\n') AS lines, string_split(lines[1], ',') AS names
    FROM indicator_files WHERE ends_with(file_name, '.csv') AND file_name <> 'last_updated.csv'
), lines AS (
    SELECT file_name, names, string_split(unnest(lines), ',') AS fields, generate_subscripts(lines, 1) AS line_no
    FROM files
), cells AS (
    SELECT file_name, line_no, fields[list_position(names, 'date')] AS date_text,
           unnest(names) AS name, unnest(fields) AS field, generate_subscripts(names, 1) AS column_no
    FROM lines WHERE line_no > 1 AND len(fields) = len(names)
)
SELECT upper(file_name[:-5]) AS ticker, split_part(name, '_', 1) AS indicator,
       try_cast(split_part(name, '_', 2) AS INT) AS period,
       try_strptime(left(date_text, 8), '%Y%m%d')::DATE AS trade_date,
       CASE WHEN regexp_full_match(field, '[-+.0-9eE]+') AND isfinite(try_cast(field AS DOUBLE))
            THEN field::DOUBLE END AS indicator_value
FROM cells
WHERE regexp_full_match(name, '[a-z]+_[0-9]{1,9}') AND regexp_full_match(date_text, '[0-9]{8} 00:00')
  AND year(trade_date) > 0
QUALIFY row_number() OVER (
    PARTITION BY ticker, indicator, period, trade_date ORDER BY file_name DESC, line_no DESC, column_no DESC) = 1
