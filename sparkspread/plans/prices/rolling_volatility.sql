SELECT commodity_code, price_date,
       CASE WHEN count(*) OVER history <= 20 THEN 0
            ELSE round((coalesce(stddev_pop(change) OVER (history ROWS 19 PRECEDING), 0)
                        * sqrt(252))::DECIMAL(38, 9), 2)
       END::DOUBLE AS volatility_pct
FROM {{daily_prices}} LEFT JOIN {{daily_returns}} USING (commodity_code, price_date)
WINDOW history AS (PARTITION BY commodity_code ORDER BY price_date)
