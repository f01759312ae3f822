SELECT request_id, signal_id, commodity_code, coalesce(name, code) AS commodity_name, requested_at AS generated_at,
       supply_demand_score, price_momentum_score, geopolitical_score, seasonal_score, composite_score, signal_rating
FROM {{generate_signals}}
JOIN {{tracked_commodities}} ON code = commodity_code
JOIN (SELECT DISTINCT request_id, requested_at, utilization_pct, inventory_days FROM market_inputs) USING (request_id)
WHERE coalesce(utilization_pct, 0) BETWEEN 0 AND 100 AND coalesce(inventory_days, 0) BETWEEN 0 AND 365
