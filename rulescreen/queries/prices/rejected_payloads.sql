-- uses: ingest_price_json
SELECT payload_id, upper(symbol) AS ticker,
       CASE WHEN regexp_full_match(coalesce(body, ''), '[[:space:]]*') THEN 'empty_body'
            WHEN NOT json_valid(body) THEN 'malformed_json'
            WHEN json_type(body, '$.historical') IS DISTINCT FROM 'ARRAY' THEN 'no_history'
            ELSE 'no_valid_bar' END AS reason
FROM price_payloads ANTI JOIN ingest_price_json USING (payload_id)
