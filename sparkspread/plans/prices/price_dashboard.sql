SELECT commodity_code, coalesce(name, commodity_code) AS commodity_name,
       coalesce(energy_type, 'Unknown') AS energy_type, prices[1] AS latest_price,
       coalesce(unit, 'USD/barrel') AS unit,
       round(mean::DECIMAL(38, 9), 2)::DOUBLE AS avg_price_30d,
       round(deviation::DECIMAL(38, 9), 2)::DOUBLE AS std_dev_30d,
       CASE WHEN deviation > 0 THEN round((deviation / nullif(mean, 0) * 100)::DECIMAL(38, 9), 2)::DOUBLE
            ELSE 0 END AS coefficient_of_variation_pct,
       CASE WHEN is_fresh AND prices[2] > 0
            THEN round(((prices[1] - prices[2]) / prices[2] * 100)::DECIMAL(38, 9), 2)::DOUBLE END AS daily_return_pct,
       CASE WHEN is_fresh AND prices[21] > 0
            THEN round(((prices[1] - prices[21]) / prices[21] * 100)::DECIMAL(38, 9), 2)::DOUBLE END AS return_20d_pct,
       latest_date
FROM (SELECT *, latest_date = max(latest_date) OVER () AS is_fresh FROM {{lookback_statistics}})
LEFT JOIN energy_commodities ON code = commodity_code
ORDER BY latest_price DESC, commodity_code
