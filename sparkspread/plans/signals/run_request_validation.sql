WITH codes AS (
    SELECT run_id, unnest(commodity_codes) AS sent, generate_subscripts(commodity_codes, 1) - 1 AS place
    FROM run_requests
),
figures AS (
    SELECT run_id, 'utilization_pct' AS field, utilization_pct AS sent, 100 AS most FROM run_requests
    UNION ALL
    SELECT run_id, 'inventory_days', inventory_days, 365 FROM run_requests
)
SELECT run_id, 'commodity_codes' AS field, place::INT AS position, sent AS bad_value, 'not_allowed' AS reason
FROM codes ANTI JOIN {{tracked_commodities}} ON code = sent
UNION
SELECT run_id, field, 0, sent,
       CASE WHEN regexp_full_match(lower(sent), ' *[-+]?(nan|inf|infinity) *') THEN 'not_finite'
            WHEN NOT regexp_full_match(sent, ' *[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)? *') THEN 'not_numeric'
            WHEN try_cast(sent AS DOUBLE) NOT BETWEEN 0 AND most THEN 'out_of_range' END AS reason
FROM figures
WHERE reason IS NOT NULL
