WITH reports AS (
    SELECT *, production_mbd - consumption_mbd + imports_mbd - exports_mbd AS net,
           if(isfinite(net), net, NULL) AS balance,
           CASE WHEN NOT coalesce(isfinite(consumption_mbd) AND consumption_mbd > 0, false) THEN 0
                WHEN isfinite(inventory_mmbl) THEN inventory_mmbl / consumption_mbd END AS cover,
           CASE WHEN cover < 20 THEN 'Critical' WHEN cover < 30 THEN 'Low'
                WHEN cover < 50 THEN 'Adequate' ELSE 'Comfortable' END AS risk,
           row_number() OVER (PARTITION BY commodity_code, date ORDER BY reported_at, report_id) AS edition,
           count(*) OVER (PARTITION BY commodity_code, date) AS editions
    FROM (SELECT DISTINCT * FROM supply_demand_balance)
)
SELECT commodity_code, date, earliest.reported_at AS first_reported_at, latest.reported_at AS final_reported_at,
       latest.balance - earliest.balance AS balance_change_mbd, earliest.risk AS first_risk, latest.risk AS final_risk
FROM reports AS earliest JOIN reports AS latest USING (commodity_code, date)
WHERE earliest.edition = 1 AND latest.edition = latest.editions AND latest.editions > 1
