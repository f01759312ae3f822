-- Each logged call once, with its body if the call succeeded and the body is a JSON object.
SELECT DISTINCT *,
       CASE WHEN error IS NULL AND json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS document
FROM model_responses
