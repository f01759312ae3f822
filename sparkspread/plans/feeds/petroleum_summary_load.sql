SELECT payload_id, 'SD_WTI_' || period || '_' || period AS balance_id, 'WTI' AS commodity_code, period,
       price_date AS date, value AS production_mbd, 0::DOUBLE AS consumption_mbd, 0::DOUBLE AS imports_mbd,
       0::DOUBLE AS exports_mbd, 0::DOUBLE AS inventory_mmbl, 0::DOUBLE AS inventory_change_mmbl,
       0::DOUBLE AS spare_capacity_mbd, 0::DOUBLE AS utilization_pct
FROM {{payload_elements}}
WHERE feed = 'eia_summary' AND position = 0 AND price_date IS NOT NULL AND value IS NOT NULL
