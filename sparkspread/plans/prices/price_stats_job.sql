SELECT commodity_code, name AS commodity_name, DATE '2025-10-31' AS analysis_date,
       prices[1] AS latest_price, prices[30] AS price_30_days_ago,
       round(mean::DECIMAL(38, 9), 2)::DOUBLE AS avg_price_30d,
       round(deviation::DECIMAL(38, 9), 2)::DOUBLE AS std_dev_30d,
       CASE WHEN prices[2] > 0
            THEN round(((prices[1] - prices[2]) / prices[2] * 100)::DECIMAL(38, 9), 2)::DOUBLE END AS daily_return_pct
FROM {{lookback_statistics}} JOIN {{tracked_commodities}} ON code = commodity_code
