SELECT *, lag(price_value, 30) OVER (PARTITION BY commodity_code ORDER BY price_date) AS past_price,
       CASE WHEN past_price > 0
            THEN round(((price_value - past_price) / past_price * 100)::DECIMAL(38, 9), 2)::DOUBLE END AS return_pct
FROM {{daily_prices}}
