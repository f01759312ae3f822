SELECT date_trunc('month', responded_at AT TIME ZONE 'UTC')::DATE AS month_start, model, count(*) AS calls,
       count(DISTINCT request_id) AS requests, count(*) FILTER (attempt > 1) AS retries,
       count(*) FILTER (document IS NULL) AS failed_calls,
       coalesce(sum(input_tokens), 0)::BIGINT AS input_tokens, coalesce(sum(output_tokens), 0)::BIGINT AS output_tokens,
       coalesce(sum(input_tokens * 0.06e-6 + output_tokens * 0.24e-6), 0) AS cost_usd
FROM {{judged_responses}} LEFT JOIN {{flatten_responses}} USING (response_id, request_id, model)
GROUP BY 1, 2
