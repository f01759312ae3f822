WITH averages AS (
    SELECT commodity_code, price_date, row_number() OVER history AS observations,
           avg(price_value) OVER (history ROWS 4 PRECEDING) AS fast,
           avg(price_value) OVER (history ROWS 19 PRECEDING) AS slow
    FROM {{daily_prices}}
    WINDOW history AS (PARTITION BY commodity_code ORDER BY price_date)
)
SELECT commodity_code, price_date, if(fast > slow, 'up', 'down') AS direction,
       round(fast::DECIMAL(38, 9), 2)::DOUBLE AS fast_avg, round(slow::DECIMAL(38, 9), 2)::DOUBLE AS slow_avg
FROM averages
WHERE observations >= 20 AND abs(fast - slow) > 1e-9
QUALIFY direction <> lag(direction) OVER (PARTITION BY commodity_code ORDER BY price_date)
