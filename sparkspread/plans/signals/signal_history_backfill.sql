WITH inputs AS (
    SELECT prices.commodity_code, price_date, return_pct AS move, volatility_pct AS swing,
           coalesce(utilization_pct, 100) AS load,
           CASE WHEN consumption_mbd > 0 THEN inventory_mmbl / consumption_mbd END AS cover
    FROM (SELECT * FROM {{period_return}} JOIN {{rolling_volatility}} USING (commodity_code, price_date)) AS prices
    ASOF LEFT JOIN {{balance_table_load}} AS weeks
        ON weeks.commodity_code = prices.commodity_code AND price_date >= date
)
SELECT commodity_code, price_date,
       50::DOUBLE
           + CASE WHEN load > 95 THEN 30 WHEN load > 90 THEN 20 WHEN load > 85 THEN 10
                  WHEN load < 75 THEN -15 ELSE 0 END
           + CASE WHEN cover < 25 THEN 20 WHEN cover < 35 THEN 10 WHEN cover > 60 THEN -10 ELSE 0 END
           AS supply_demand_score,
       50::DOUBLE
           + CASE WHEN move > 15 THEN 25 WHEN move > 5 THEN 15 WHEN move > 0 THEN 5
                  WHEN move < -15 THEN -25 WHEN move < -5 THEN -15 ELSE 0 END
           + CASE WHEN swing < 20 THEN 5 WHEN swing > 50 THEN -10 ELSE 0 END AS price_momentum_score,
       50::DOUBLE AS geopolitical_score, if(month(price_date) IN (9, 10, 11), 55, 50)::DOUBLE AS seasonal_score,
       round(0.30 * supply_demand_score + 0.25 * price_momentum_score + 12.5 + 0.20 * seasonal_score, 2)
           AS composite_score,
       CASE WHEN composite_score >= 80 THEN 'Strong Buy' WHEN composite_score >= 65 THEN 'Buy'
            WHEN composite_score >= 35 THEN 'Hold' WHEN composite_score >= 20 THEN 'Sell'
            ELSE 'Strong Sell' END AS signal_rating
FROM inputs
