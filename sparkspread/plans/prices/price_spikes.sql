SELECT commodity_code, price_date, price_value, change AS daily_return_pct,
       (change - avg(change) OVER before) / stddev_pop(change) OVER before AS z_score
FROM {{daily_returns}}
WINDOW before AS (PARTITION BY commodity_code ORDER BY price_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER before = 20 AND stddev_pop(change) OVER before >= 1e-9 AND abs(z_score) > 5
