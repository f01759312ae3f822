WITH packed AS (
    SELECT conv_id,
           list({'role': role, 'content': [{'text': text}]} ORDER BY turn, role, text)
               FILTER (role <> 'system') AS messages,
           nullif(string_agg(text, chr(10) ORDER BY turn, text) FILTER (role = 'system'), '') AS system_text
    FROM (SELECT DISTINCT * FROM conversations WHERE turn IS NOT NULL AND role IS NOT NULL AND text IS NOT NULL)
    GROUP BY conv_id
)
SELECT conv_id, len(messages) AS message_count, system_text,
       concat('{"messages":', to_json(messages), ',"system":[{"text":' || to_json(system_text) || '}]',
              ',"inferenceConfig":{"maxTokens":1500,"temperature":0.3}}') AS request
FROM packed
WHERE len(messages) > 0
