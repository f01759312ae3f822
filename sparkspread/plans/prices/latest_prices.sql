SELECT commodity_code, coalesce(name, commodity_code) AS commodity_name,
       coalesce(energy_type, 'Unknown') AS energy_type, coalesce(unit, 'USD/barrel') AS unit,
       max(price_date) AS latest_date, arg_max(price_value, price_date) AS latest_price,
       min(price_date) FILTER (price_date >= DATE '2025-09-26') AS base_date,
       arg_min(price_value, price_date) FILTER (price_date >= DATE '2025-09-26') AS base_price
FROM {{daily_prices}} LEFT JOIN energy_commodities ON code = commodity_code
WHERE price_date <= DATE '2025-10-31'
GROUP BY commodity_code, name, energy_type, unit
