SELECT DISTINCT response_id, request_id, commodity_code, requested_at, responded_at, attempt,
       left(content, 4000) AS ai_analysis
FROM {{flatten_responses}}
JOIN model_responses USING (response_id, request_id)
JOIN market_inputs USING (request_id)
WHERE responded_at BETWEEN requested_at AND requested_at + INTERVAL 10 MINUTE
