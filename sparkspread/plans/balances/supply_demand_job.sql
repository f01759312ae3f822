SELECT * EXCLUDE (reported_at, report_id),
       production_mbd - consumption_mbd + imports_mbd - exports_mbd AS implied_balance_mbd,
       if(consumption_mbd > 0, inventory_mmbl / consumption_mbd, 0) AS inventory_coverage_days,
       CASE WHEN inventory_coverage_days < 20 THEN 'Critical' WHEN inventory_coverage_days < 30 THEN 'Low'
            WHEN inventory_coverage_days < 50 THEN 'Adequate' ELSE 'Comfortable' END AS drawdown_risk,
       TIMESTAMPTZ '2025-11-10 03:00:00+00' AS computed_at
FROM {{balance_table_load}}
QUALIFY row_number() OVER (PARTITION BY commodity_code ORDER BY date DESC) <= 52
