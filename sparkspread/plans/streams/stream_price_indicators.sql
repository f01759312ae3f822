SELECT commodity_code, price_date AS latest_date, price_value AS latest_price, return_pct, moving_avg, volatility_pct
FROM {{period_return}}
JOIN {{moving_average}} USING (commodity_code, price_date, price_value)
JOIN {{rolling_volatility}} USING (commodity_code, price_date)
QUALIFY price_date = max(price_date) OVER (PARTITION BY commodity_code)
