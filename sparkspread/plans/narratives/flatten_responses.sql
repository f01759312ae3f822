SELECT response_id, request_id, model,
       coalesce(array_to_string(json_extract_string(document, '$.output.message.content[*].text'), ''), '') AS content,
       coalesce(try_cast(json_extract_string(document, '$.usage.inputTokens') AS BIGINT), 0) AS input_tokens,
       coalesce(try_cast(json_extract_string(document, '$.usage.outputTokens') AS BIGINT), 0) AS output_tokens,
       coalesce(json_extract_string(document, '$.stopReason'),
                json_extract_string(document, '$.output.message.stopReason')) AS stop_reason
FROM {{judged_responses}}
WHERE document IS NOT NULL
