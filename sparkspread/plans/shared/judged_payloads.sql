-- Each payload once, with its body if that is a JSON object and the reason why it failed, if any.
SELECT DISTINCT payload_id, feed, series_id, frequency, fetched_at,
       CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS document,
       CASE WHEN regexp_full_match(coalesce(body, ''), '\s*') THEN 'empty_body'
            WHEN document IS NULL THEN 'not_json'
            WHEN json_extract(document, '$.response.error')::VARCHAR
                NOT IN ('null', '""', '{}', '[]', 'false', '0', '0.0') THEN 'provider_error' END AS failure
FROM provider_payloads
