WITH payloads AS (
    SELECT series_id, fetched_at,
           CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS document
    FROM (FROM supplementary_payloads UNION ALL BY NAME FROM provider_payloads)
    WHERE feed = 'alphavantage'
),
elements AS (
    SELECT series_id, fetched_at,
           json_extract_string(element, '$.date') AS day, json_extract_string(element, '$.value') AS sent
    FROM (SELECT *, unnest(json_extract(document, '$.data[*]')) AS element FROM payloads)
),
fetched AS (
    SELECT code AS commodity_code, name AS commodity_name, try_cast(day AS DATE) AS price_date,
           try_cast(sent AS DOUBLE) AS price_value, 'AlphaVantage' AS source, fetched_at AS ingested_at
    FROM elements JOIN energy_commodities ON code = series_id
    WHERE regexp_full_match(day, '\d{4}-\d\d-\d\d') AND day >= '0001' AND regexp_full_match(sent, '[-+0-9.eE ]+')
)
SELECT *
FROM (FROM price_series UNION ALL BY NAME FROM fetched)
WHERE price_date IS NOT NULL AND isfinite(price_value)
QUALIFY row_number() OVER (
    PARTITION BY commodity_code, price_date
    ORDER BY source = 'AlphaVantage', ingested_at DESC, price_value DESC, source, commodity_name NULLS LAST) = 1
