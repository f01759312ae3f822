WITH drafts AS (SELECT DISTINCT * FROM signal_drafts),
numbers AS (
    SELECT draft_id, unnest(range(4, 10)) AS priority,
           unnest(['supply_demand_score', 'price_momentum_score', 'geopolitical_score', 'seasonal_score',
                   'composite_score', 'confidence_score']) AS field,
           unnest([supply_demand_score, price_momentum_score, geopolitical_score, seasonal_score,
                   composite_score, confidence_score]) AS number
    FROM drafts
),
failures (draft_id, priority, field, reason) AS (
    SELECT draft_id, 1, 'status', 'not_allowed' FROM drafts WHERE status IS DISTINCT FROM 'analyzed'
    UNION ALL
    SELECT draft_id, 2, 'commodity_code', 'not_allowed'
    FROM drafts ANTI JOIN {{tracked_commodities}} ON code = commodity_code
    UNION ALL
    SELECT draft_id, 3, 'signal_rating', 'not_allowed'
    FROM drafts WHERE signal_rating NOT IN ('Strong Buy', 'Buy', 'Hold', 'Sell', 'Strong Sell')
    UNION ALL
    SELECT draft_id, priority, field, if(isfinite(number), 'out_of_range', 'not_finite')
    FROM numbers WHERE if(field = 'confidence_score', number NOT BETWEEN 0 AND 1, number NOT BETWEEN -1000 AND 1000)
)
SELECT draft_id, commodity_code, arg_min(field, priority) AS field, arg_min(reason, priority) AS reason
FROM drafts JOIN failures USING (draft_id)
GROUP BY draft_id, commodity_code
