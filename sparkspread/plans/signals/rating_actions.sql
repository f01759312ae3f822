SELECT commodity_code, generated_at, rating AS signal_rating,
       CASE rating WHEN 'Strong Buy' THEN 'Aggressive Long' WHEN 'Buy' THEN 'Accumulate' WHEN 'Hold' THEN 'Maintain'
                   WHEN 'Sell' THEN 'Reduce' ELSE 'Exit / Short' END AS action,
       previous_rating
FROM {{rated_drafts}}
QUALIFY row_number() OVER (PARTITION BY commodity_code ORDER BY generated_at DESC, draft_id DESC) = 1
