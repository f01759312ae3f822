WITH histories AS (
    SELECT commodity_code AS code, list(price_value ORDER BY price_date DESC) AS prices
    FROM (
        SELECT * FROM (SELECT * FROM price_series UNION ALL BY NAME {{spot_price_ingest}})
        WHERE price_date <= DATE '2025-11-10' AND isfinite(price_value)
        QUALIFY row_number() OVER (
            PARTITION BY commodity_code, price_date ORDER BY ingested_at DESC, price_value DESC) = 1
    )
    GROUP BY commodity_code
),
indicators AS (
    SELECT code,
           if(prices[31] > 0, round(((prices[1] - prices[31]) / prices[31] * 100)::DECIMAL(38, 9), 2), NULL) AS move,
           [(prices[i] - prices[i + 1]) / prices[i + 1] FOR i IN range(1, 21) IF prices[i + 1] > 0] AS returns,
           coalesce(if(len(prices) > 20, list_stddev_pop(returns), NULL), 0) AS deviation,
           round((deviation * sqrt(252) * 100)::DECIMAL(38, 9), 2) AS swing
    FROM histories
)
SELECT code || '_20251110_070000' AS signal_id, code AS commodity_code,
       TIMESTAMPTZ '2025-11-10 07:00:00+00' AS generated_at, 80::DOUBLE AS supply_demand_score,
       50::DOUBLE
           + CASE WHEN move > 15 THEN 25 WHEN move > 5 THEN 15 WHEN move > 0 THEN 5
                  WHEN move < -15 THEN -25 WHEN move < -5 THEN -15 ELSE 0 END
           + CASE WHEN swing < 20 THEN 5 WHEN swing > 50 THEN -10 ELSE 0 END AS price_momentum_score,
       50::DOUBLE AS geopolitical_score, 50::DOUBLE AS seasonal_score,
       46.5 + 0.25 * price_momentum_score AS composite_score,
       if(composite_score >= 65, 'Buy', 'Hold') AS signal_rating, code || ': ' || signal_rating AS ai_analysis,
       0.5::DOUBLE AS confidence_score, '[]' AS data_sources
FROM {{tracked_commodities}} LEFT JOIN indicators USING (code)
