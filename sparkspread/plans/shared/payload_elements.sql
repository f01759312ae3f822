-- The elements of response.data in every good payload, with date and number where they are such.
SELECT payload_id, feed, series_id, frequency, fetched_at, (place - 1)::INT AS position,
       json_extract_string(element, '$.period') AS period,
       json_exists(element, '$.value') AS has_value,
       json_extract_string(element, '$.value') AS sent,
       CASE WHEN regexp_full_match(period, '\d{4}-\d\d-\d\d') AND period >= '0001'
            THEN try_cast(period AS DATE) END AS price_date,
       CASE WHEN regexp_full_match(sent, '[-+0-9.eE ]+') AND isfinite(try_cast(sent AS DOUBLE))
            THEN try_cast(sent AS DOUBLE) END AS value
FROM (
    SELECT *, unnest(elements) AS element, generate_subscripts(elements, 1) AS place
    FROM (SELECT *, json_extract(document, '$.response.data[*]') AS elements FROM {{judged_payloads}})
    WHERE failure IS NULL
)
