-- Every scoring request once, with its component scores, composite and rating.
SELECT request_id, commodity_code, requested_at, utilization_pct, inventory_days,
       if(isfinite(supply_demand_score), supply_demand_score, 50 + load_points + cover_points) AS supply,
       if(isfinite(price_momentum_score), price_momentum_score, 50 + move_points + swing_points) AS momentum,
       if(isfinite(geopolitical_score), geopolitical_score, 50 + risk_points + compliance_points) AS politics,
       if(isfinite(seasonal_score), seasonal_score, 50 + driving_points + heating_points + month_points) AS season,
       round((0.30 * supply + 0.25 * momentum + 0.25 * politics + 0.20 * season)::DECIMAL(38, 9), 2)::DOUBLE AS blend,
       CASE WHEN blend >= 80 THEN 'Strong Buy' WHEN blend >= 65 THEN 'Buy' WHEN blend >= 35 THEN 'Hold'
            WHEN blend >= 20 THEN 'Sell' ELSE 'Strong Sell' END AS signal_rating
FROM {{request_points}}
