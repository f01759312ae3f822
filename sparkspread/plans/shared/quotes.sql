-- The first observation of every payload of the second provider, where it is a finite number.
SELECT payload_id, series_id, fetched_at,
       json_extract_string(document, '$.observations[0].value') AS sent,
       CASE WHEN regexp_full_match(sent, '[-+0-9.eE ]+') AND isfinite(try_cast(sent AS DOUBLE))
            THEN try_cast(sent AS DOUBLE) END AS price
FROM {{judged_payloads}}
WHERE feed = 'fred'
