-- Each code's prices of the 30 days up to the report date, newest first, with mean and deviation.
SELECT commodity_code, max(price_date) AS latest_date, list(price_value ORDER BY price_date DESC) AS prices,
       avg(price_value) AS mean, stddev_samp(price_value) AS deviation
FROM {{daily_prices}}
WHERE price_date BETWEEN DATE '2025-10-01' AND DATE '2025-10-31'
GROUP BY commodity_code
