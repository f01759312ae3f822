SELECT request_id,
       coalesce(nullif(commodity_code, ''), 'signal')
           || strftime(requested_at AT TIME ZONE 'UTC', '_%Y%m%d_%H%M%S') AS signal_id,
       commodity_code, supply AS supply_demand_score, momentum AS price_momentum_score,
       politics AS geopolitical_score, season AS seasonal_score, blend AS composite_score, signal_rating
FROM {{scored_requests}}
