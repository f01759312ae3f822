WITH sent AS (
    SELECT conv_id, system_text, json_extract_string(request, '$.messages[*].content[0].text') AS texts,
           if(json_extract_string(request, '$.messages[0].role') = 'user',
              message_count || ': ' || texts[-1], NULL) AS whole
    FROM {{conversation_requests}}
)
SELECT conv_id, left(whole, 1500) AS reply,
       if(whole IS NULL, 0, length(concat(array_to_string(texts, ''), system_text))) AS input_tokens,
       coalesce(length(reply), 0) AS output_tokens,
       CASE WHEN reply = whole THEN 'end_turn' WHEN reply <> whole THEN 'max_tokens' END AS stop_reason,
       if(whole IS NULL, 'no opening user turn', NULL) AS error
FROM sent
