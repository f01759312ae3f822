WITH fitted AS (
    SELECT record_id, received_at AS updated_at,
           coalesce(document ->> 'commodity_id', '') AS commodity_id,
           coalesce(document ->> 'code', '') AS code,
           coalesce(document ->> 'name', '') AS name,
           coalesce(document ->> 'energy_type', 'Crude Oil') AS energy_type,
           coalesce(try_cast(document ->> 'current_price' AS DOUBLE), 0) AS current_price,
           coalesce(document ->> 'unit', 'USD/barrel') AS unit,
           coalesce(document ->> 'eia_series_id', '') AS eia_series_id
    FROM {{judged_records}}
    WHERE kind = 'commodity' AND reason IS NULL
)
SELECT coalesce(max(if(record_id IS NULL, commodity_id, NULL)) OVER (PARTITION BY code),
                nullif(commodity_id, ''), 'NRG_' || code) AS commodity_id,
       code, name, energy_type, current_price, unit, eia_series_id, updated_at
FROM (SELECT * FROM energy_commodities UNION ALL BY NAME SELECT * FROM fitted WHERE code <> '')
QUALIFY row_number() OVER (PARTITION BY code ORDER BY updated_at DESC, record_id DESC NULLS FIRST) = 1
