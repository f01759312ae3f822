WITH supply AS (
    SELECT commodity_code, coalesce(utilization_pct, 80) AS utilization_pct,
           if(consumption_mbd > 0, inventory_mmbl / consumption_mbd, NULL) AS inventory_days
    FROM {{newest_balances}} AS newest
    WHERE inventory_days IS NOT NULL OR newest.utilization_pct IS NOT NULL
),
recent_prices AS (FROM price_series WHERE price_date <= '2025-10-31'),
momentum AS (
    WITH price_series AS (FROM recent_prices)
    SELECT commodity_code, return_pct AS return_30d, volatility_pct AS volatility
    FROM {{stream_price_indicators}}
    WHERE latest_date >= '2025-10-24' AND return_pct IS NOT NULL
),
politics AS (
    SELECT commodity_code, geopolitical_risk, opec_compliance
    FROM market_inputs
    WHERE requested_at >= '2025-10-01 00:00:00+00' AND requested_at < '2025-11-01 00:00:00+00'
      AND isfinite(geopolitical_risk) AND isfinite(opec_compliance)
    QUALIFY row_number() OVER (PARTITION BY commodity_code ORDER BY requested_at DESC, request_id DESC) = 1
),
evidence AS (
    SELECT *, 10 AS month, false AS is_driving_season,
           energy_type IN ('Natural Gas', 'Heating Oil') AS is_heating_season,
           if(utilization_pct IS NULL, 50, NULL)::DOUBLE AS supply_demand_score,
           NULL::DOUBLE AS price_momentum_score, NULL::DOUBLE AS geopolitical_score, NULL::DOUBLE AS seasonal_score,
           NULL AS request_id, NULL AS requested_at
    FROM (SELECT code AS commodity_code, energy_type FROM energy_commodities)
    LEFT JOIN supply USING (commodity_code)
    LEFT JOIN momentum USING (commodity_code)
    LEFT JOIN politics USING (commodity_code)
),
scored AS (WITH market_inputs AS (FROM evidence) FROM {{scored_requests}})
SELECT commodity_code, scored.supply AS supply_demand_score, scored.momentum AS price_momentum_score,
       scored.politics AS geopolitical_score, season AS seasonal_score, blend AS composite_score, signal_rating,
       (0.20 + if(evidence.utilization_pct IS NULL, 0, 0.30) + if(return_30d IS NULL, 0, 0.25)
             + if(opec_compliance IS NULL, 0, 0.25))::DOUBLE AS confidence_score,
       if(evidence.utilization_pct IS NULL, [], ['balances']) || if(return_30d IS NULL, [], ['prices'])
           || if(opec_compliance IS NULL, [], ['requests']) AS data_sources
FROM scored JOIN evidence USING (commodity_code)
