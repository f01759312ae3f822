WITH effects AS (
    SELECT DISTINCT request_id, signal_rating,
           if(isfinite(supply_demand_score), 0, 0.30) * load_points AS utilization_pct,
           if(isfinite(supply_demand_score), 0, 0.30) * cover_points AS inventory_days,
           if(isfinite(price_momentum_score), 0, 0.25) * move_points AS return_30d,
           if(isfinite(price_momentum_score), 0, 0.25) * swing_points AS volatility,
           if(isfinite(geopolitical_score), 0, 0.25) * risk_points AS geopolitical_risk,
           if(isfinite(geopolitical_score), 0, 0.25) * compliance_points AS opec_compliance,
           if(isfinite(seasonal_score), 0, 0.20) * driving_points AS is_driving_season,
           if(isfinite(seasonal_score), 0, 0.20) * heating_points AS is_heating_season,
           if(isfinite(seasonal_score), 0, 0.20) * month_points AS month
    FROM {{request_points}} JOIN (SELECT request_id, signal_rating FROM {{scored_requests}}) USING (request_id)
)
SELECT signal_rating, input, count(*) AS signals, count(*) FILTER (effect > 0) AS raised,
       count(*) FILTER (effect < 0) AS lowered, avg(effect)::DOUBLE AS mean_effect
FROM (UNPIVOT effects ON * EXCLUDE (request_id, signal_rating) INTO NAME input VALUE effect)
GROUP BY ALL
