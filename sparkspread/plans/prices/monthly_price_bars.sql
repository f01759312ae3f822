WITH bars AS (
    SELECT commodity_code, date_trunc('month', price_date)::DATE AS month_start,
           arg_min(price_value, price_date) AS open_price, max(price_value) AS high_price,
           min(price_value) AS low_price, arg_max(price_value, price_date) AS close_price,
           avg(price_value) AS mean_price, count(*) AS price_days
    FROM {{daily_prices}}
    GROUP BY ALL
)
SELECT bar.*, (bar.close_price - earlier.close_price) / earlier.close_price * 100 AS return_pct
FROM bars AS bar
LEFT JOIN bars AS earlier ON earlier.commodity_code = bar.commodity_code
    AND earlier.month_start + INTERVAL 1 MONTH = bar.month_start AND earlier.close_price > 0
