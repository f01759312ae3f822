SELECT series_id, commodity_code, source, frequency, count(*) AS point_count,
       max(price_date) FILTER (isfinite(price_value)) AS latest_date,
       last(price_value ORDER BY price_date, added_at, price_value)
           FILTER (price_date IS NOT NULL AND isfinite(price_value)) AS latest_price,
       min(added_at) AS created_at
FROM price_points
GROUP BY ALL
