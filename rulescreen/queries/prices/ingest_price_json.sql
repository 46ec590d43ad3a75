WITH documents AS (
    SELECT payload_id, upper(symbol) AS ticker,
           CASE WHEN json_valid(body) THEN json_extract(body, '$.historical') END AS history
    FROM price_payloads
), elements AS (
    SELECT payload_id, ticker, unnest(json_extract(history, '$[*]')) AS element,
           unnest(range(json_array_length(history)::BIGINT)) AS place
    FROM documents WHERE json_type(history) = 'ARRAY'
), fields AS (
    SELECT *, json_extract_string(element, '$.date') AS date_text,
           list_transform(json_extract(element, ['$.open', '$.high', '$.low', '$.adjClose', '$.volume']),
               lambda v: CASE WHEN json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN v::VARCHAR END) AS numbers
    FROM elements
)
SELECT payload_id, ticker, try_cast(date_text AS DATE) AS trade_date,
       numbers[1]::DOUBLE AS open_price, numbers[2]::DOUBLE AS high_price, numbers[3]::DOUBLE AS low_price,
       numbers[4]::DOUBLE AS close_price,
       CASE WHEN regexp_full_match(numbers[5], '-?[0-9]+') THEN try_cast(numbers[5] AS BIGINT)
            ELSE try_cast(trunc(numbers[5]::DOUBLE) AS BIGINT) END AS volume
FROM fields
WHERE regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND trade_date BETWEEN DATE '2024-06-28' - 9125 AND DATE '2024-06-28'
  AND isfinite(close_price) AND close_price >= 0
QUALIFY row_number() OVER (PARTITION BY payload_id, trade_date ORDER BY place) = 1
