WITH fitted AS (
    SELECT record_id,
           coalesce(document ->> 'signal_id', '') AS signal_id,
           coalesce(document ->> 'commodity_code', '') AS commodity_code,
           coalesce(document ->> 'ai_analysis', '') AS ai_analysis,
           coalesce(try_cast(document ->> 'supply_demand_score' AS DOUBLE), 50) AS supply_demand_score,
           coalesce(try_cast(document ->> 'price_momentum_score' AS DOUBLE), 50) AS price_momentum_score,
           coalesce(try_cast(document ->> 'geopolitical_score' AS DOUBLE), 50) AS geopolitical_score,
           coalesce(try_cast(document ->> 'seasonal_score' AS DOUBLE), 50) AS seasonal_score,
           coalesce(try_cast(document ->> 'confidence_score' AS DOUBLE), 0) AS confidence_score,
           coalesce(try_strptime(document ->> 'generated_at', '%Y-%m-%dT%H:%M:%S'),
                    received_at AT TIME ZONE 'UTC') AS clock
    FROM {{judged_records}}
    WHERE kind = 'signal' AND reason IS NULL
)
SELECT record_id,
       coalesce(nullif(signal_id, ''),
                coalesce(nullif(commodity_code, ''), 'signal') || strftime(clock, '_%Y%m%d_%H%M%S')) AS signal_id,
       commodity_code, clock AT TIME ZONE 'UTC' AS generated_at,
       supply_demand_score, price_momentum_score, geopolitical_score, seasonal_score,
       round((0.30 * supply_demand_score + 0.25 * price_momentum_score + 0.25 * geopolitical_score
              + 0.20 * seasonal_score)::DECIMAL(38, 9), 2)::DOUBLE AS composite_score,
       CASE WHEN composite_score >= 80 THEN 'Strong Buy' WHEN composite_score >= 65 THEN 'Buy'
            WHEN composite_score >= 35 THEN 'Hold' WHEN composite_score >= 20 THEN 'Sell'
            ELSE 'Strong Sell' END AS signal_rating,
       ai_analysis, confidence_score
FROM fitted
