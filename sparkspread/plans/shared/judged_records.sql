-- Each loose record once, with its body if that is a JSON object and the first reason to refuse it.
WITH models (kind, label_path, labels, number_fields) AS (
    VALUES
    ('commodity', '$.energy_type',
     ['Crude Oil', 'Natural Gas', 'Gasoline', 'Heating Oil', 'Electricity', 'Renewable', 'Nuclear', 'Coal'],
     ['current_price']),
    ('balance', NULL, [],
     ['production_mbd', 'consumption_mbd', 'imports_mbd', 'exports_mbd', 'inventory_mmbl', 'inventory_change_mmbl',
      'spare_capacity_mbd', 'utilization_pct']),
    ('pipe', '$.status', ['Operational', 'Reduced Flow', 'Shutdown', 'Planned Maintenance', 'Force Majeure'],
     ['capacity_bpd', 'current_flow_bpd', 'length_miles']),
    ('refinery', '$.status', ['Operating', 'Maintenance', 'Shutdown', 'Idle'],
     ['capacity_bpd', 'utilization_pct', 'throughput_bpd']),
    ('signal', '$.signal_rating', ['Strong Buy', 'Buy', 'Hold', 'Sell', 'Strong Sell'],
     ['supply_demand_score', 'price_momentum_score', 'geopolitical_score', 'seasonal_score', 'composite_score',
      'confidence_score'])
),
decoded AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS document
    FROM (SELECT DISTINCT * FROM inbound_records) LEFT JOIN models USING (kind)
),
inspected AS (
    SELECT *, json_extract_string(document, label_path) AS label,
           [json_extract_string(document, '$.' || field) FOR field IN number_fields] AS numbers
    FROM decoded
)
SELECT record_id, kind, received_at, document, label,
       CASE WHEN number_fields IS NULL THEN 'unknown_kind'
            WHEN document IS NULL THEN 'not_json'
            WHEN NOT list_contains(labels, label) THEN 'bad_label'
            WHEN list_count(numbers) > len([sent FOR sent IN numbers
                IF regexp_full_match(sent, '[-+0-9.eE ]+') AND isfinite(try_cast(sent AS DOUBLE))]) THEN 'bad_number'
       END AS reason
FROM inspected
