WITH recent AS (SELECT * FROM {{daily_prices}} WHERE price_date BETWEEN DATE '2025-10-01' AND DATE '2025-10-31')
SELECT grade.commodity_code, price_date, grade.price_value, brent.price_value AS benchmark_price,
       grade.price_value - brent.price_value AS spread
FROM recent AS grade JOIN recent AS brent USING (price_date)
WHERE brent.commodity_code = 'BRENT'
  AND grade.commodity_code IN (SELECT code FROM energy_commodities WHERE energy_type = 'Crude Oil' AND code <> 'BRENT')
