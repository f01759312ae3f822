WITH weeks AS (
    SELECT *, production_mbd - consumption_mbd + imports_mbd - exports_mbd AS balance,
           CASE WHEN consumption_mbd > 0 THEN inventory_mmbl / consumption_mbd END AS cover
    FROM {{balance_table_load}}
)
SELECT commodity_code, coalesce(name, commodity_code) AS commodity_name, period, date,
       production_mbd, consumption_mbd, imports_mbd, exports_mbd, balance AS implied_balance_mbd,
       inventory_mmbl, inventory_change_mmbl,
       if(consumption_mbd > 0, round(cover::DECIMAL(38, 9), 1)::DOUBLE, 0) AS inventory_coverage_days,
       CASE WHEN cover < 20 THEN 'Critical' WHEN cover < 30 THEN 'Low'
            WHEN cover < 50 THEN 'Adequate' ELSE 'Comfortable' END AS drawdown_risk,
       spare_capacity_mbd, utilization_pct,
       round((balance - coalesce((
           SELECT avg(earlier.balance) FROM weeks AS earlier
           WHERE earlier.commodity_code = weeks.commodity_code
             AND earlier.date BETWEEN weeks.date - 28 AND weeks.date - 1
       ), 0))::DECIMAL(38, 9), 2)::DOUBLE AS balance_vs_4w_avg_mbd
FROM weeks LEFT JOIN energy_commodities ON code = commodity_code
ORDER BY commodity_code, date DESC
