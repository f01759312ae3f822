WITH daily AS {{daily_prices}}
SELECT crude.commodity_code, price_date, crude.price_value AS crude_price,
       28 * gasoline.price_value + 14 * distillate.price_value AS product_value, product_value - crude_price AS margin
FROM daily AS crude
JOIN daily AS gasoline USING (price_date)
JOIN daily AS distillate USING (price_date)
JOIN energy_commodities ON code = crude.commodity_code
WHERE gasoline.commodity_code = 'RBOB' AND distillate.commodity_code = 'HO'
  AND energy_type = 'Crude Oil' AND coalesce(unit, 'USD/barrel') = 'USD/barrel'
