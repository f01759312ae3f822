WITH requests AS (SELECT DISTINCT request_id, commodity_code, requested_at FROM market_inputs),
known AS (
    SELECT request_id, max({'date': price_date, 'seen': ingested_at, 'price': price_value}) AS quote
    FROM requests JOIN price_series USING (commodity_code)
    WHERE isfinite(price_value) AND ingested_at <= requested_at
      AND price_date <= (requested_at AT TIME ZONE 'UTC')::DATE
    GROUP BY request_id
)
SELECT request_id, requests.commodity_code, quote.date AS price_date, quote.price AS known_price,
       price_value AS final_price, quote.price <> price_value AS is_revised
FROM requests
LEFT JOIN known USING (request_id)
LEFT JOIN {{daily_prices}} AS daily ON daily.commodity_code = requests.commodity_code AND daily.price_date = quote.date
