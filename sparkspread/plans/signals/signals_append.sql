SELECT commodity_code || strftime(generated_at AT TIME ZONE 'UTC', '_%Y%m%d_%H%M%S') AS signal_id,
       commodity_code, generated_at,
       coalesce(supply_demand_score, 50) AS supply_demand_score,
       coalesce(price_momentum_score, 50) AS price_momentum_score,
       coalesce(geopolitical_score, 50) AS geopolitical_score, coalesce(seasonal_score, 50) AS seasonal_score,
       coalesce(composite_score, 50) AS composite_score, coalesce(signal_rating, 'Hold') AS signal_rating,
       left(coalesce(ai_analysis, ''), 4000) AS ai_analysis, coalesce(confidence_score, 0.5) AS confidence_score,
       to_json(coalesce(data_sources, []))::VARCHAR AS data_sources
FROM signal_drafts
WHERE draft_id NOT IN (SELECT draft_id FROM {{signal_write_rejects}})
QUALIFY row_number() OVER (PARTITION BY signal_id ORDER BY draft_id DESC) = 1
