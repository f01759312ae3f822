-- The percent change of each daily price that follows a positive one.
SELECT commodity_code, price_date, price_value, (price_value - previous) / previous * 100 AS change
FROM (
    SELECT *, lag(price_value) OVER (PARTITION BY commodity_code ORDER BY price_date) AS previous
    FROM {{daily_prices}}
)
WHERE previous > 0
