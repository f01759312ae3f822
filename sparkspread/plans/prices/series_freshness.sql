SELECT coalesce(commodity_code, code) AS commodity_code, code IS NOT NULL AS in_catalog,
       count(price_date) AS priced_days, min(price_date) AS first_date, max(price_date) AS latest_date,
       (DATE '2025-10-31' - max(price_date))::INT AS days_stale, max(gap)::INT AS longest_gap_days
FROM (
    SELECT *, price_date - lag(price_date) OVER (PARTITION BY commodity_code ORDER BY price_date) AS gap
    FROM {{daily_prices}}
    WHERE price_date <= DATE '2025-10-31'
) FULL JOIN energy_commodities ON code = commodity_code
GROUP BY 1, 2
