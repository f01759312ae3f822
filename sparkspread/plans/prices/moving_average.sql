SELECT *, CASE WHEN count(*) OVER latest = 20
               THEN round((avg(price_value) OVER latest)::DECIMAL(38, 9), 2)::DOUBLE END AS moving_avg
FROM {{daily_prices}}
WINDOW latest AS (PARTITION BY commodity_code ORDER BY price_date ROWS 19 PRECEDING)
