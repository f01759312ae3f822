SELECT 'ingest' AS origin, payload_id AS input_id, fetched_at AS arrived_at, failure AS reason
FROM {{judged_payloads}}
WHERE failure IS NOT NULL
UNION
SELECT 'scoring', request_id, requested_at,
       CASE WHEN code IS NULL THEN 'bad_code' WHEN utilization_pct NOT BETWEEN 0 AND 100 THEN 'bad_utilization'
            WHEN inventory_days NOT BETWEEN 0 AND 365 THEN 'bad_inventory' END AS reason
FROM market_inputs LEFT JOIN {{tracked_commodities}} ON code = commodity_code
WHERE reason IS NOT NULL
