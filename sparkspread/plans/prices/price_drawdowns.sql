WITH judged AS (
    SELECT *,
           coalesce(price_value > 3 * least(lead(price_value) OVER history, lead(price_value, 2) OVER history), false)
           AND coalesce(price_value > 3 * least(lag(price_value) OVER history, lag(price_value, 2) OVER history), true)
           AS is_spike
    FROM {{daily_prices}}
    WHERE price_value > 0
    WINDOW history AS (PARTITION BY commodity_code ORDER BY price_date)
),
peaked AS (
    SELECT *, max(if(is_spike, NULL, price_value)) OVER history AS peak_price, lag(is_spike) OVER history AS after_spike
    FROM judged
    WINDOW history AS (PARTITION BY commodity_code ORDER BY price_date)
    QUALIFY NOT is_spike
),
dated AS (
    SELECT *, min(if(price_value = peak_price, price_date, NULL)) OVER (
        PARTITION BY commodity_code ORDER BY price_date DESC) AS recovered_on
    FROM peaked
)
SELECT commodity_code, min(price_date) AS start_date, peak_price,
       first(price_date ORDER BY price_value, price_date) AS trough_date, min(price_value) AS trough_price,
       round(((1 - trough_price / peak_price) * 100)::DECIMAL(38, 9), 2)::DOUBLE AS depth_pct, recovered_on,
       count(*) FILTER (after_spike) AS spikes_skipped
FROM dated
WHERE price_value < peak_price
GROUP BY commodity_code, peak_price, recovered_on
HAVING depth_pct >= 10
