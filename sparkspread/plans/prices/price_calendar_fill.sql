WITH daily AS {{daily_prices}},
calendar AS (
    SELECT commodity_code, unnest(generate_series(min(price_date), max(price_date), INTERVAL 1 DAY))::DATE AS day
    FROM daily
    GROUP BY commodity_code
)
SELECT calendar.commodity_code, day AS price_date, price_value, day > daily.price_date AS is_filled,
       (day - daily.price_date)::INT AS age_days
FROM calendar ASOF JOIN daily ON calendar.commodity_code = daily.commodity_code AND day >= daily.price_date
WHERE day = daily.price_date OR isodow(day) <= 5
