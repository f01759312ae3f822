SELECT commodity_code, price_date, price_value, recency_rank::INT AS recency_rank,
       CASE WHEN back_1 > 0
            THEN round(((price_value - back_1) / back_1 * 100)::DECIMAL(38, 9), 2)::DOUBLE END AS daily_return_pct,
       CASE WHEN back_20 > 0
            THEN round(((price_value - back_20) / back_20 * 100)::DECIMAL(38, 9), 2)::DOUBLE END AS return_20_obs_pct,
       round(mean::DECIMAL(38, 9), 2)::DOUBLE AS window_mean,
       round(deviation::DECIMAL(38, 9), 2)::DOUBLE AS window_stddev
FROM (
    SELECT *, row_number() OVER (series ORDER BY price_date DESC) AS recency_rank,
           lag(price_value) OVER (series ORDER BY price_date) AS back_1,
           lag(price_value, 20) OVER (series ORDER BY price_date) AS back_20,
           avg(price_value) OVER series AS mean, stddev_samp(price_value) OVER series AS deviation
    FROM {{daily_prices}}
    WHERE price_date BETWEEN DATE '2025-10-01' AND DATE '2025-10-31'
    WINDOW series AS (PARTITION BY commodity_code)
)
